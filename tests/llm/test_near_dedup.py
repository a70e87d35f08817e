import random
import re
from itertools import combinations

from pyspark.sql import functions as F

from souk.llm.near_dedup import distant_neighbours, links_between, near_duplicates, scattered_sets, shingle_sets
from souk.operators.components import connected


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


def brute_force(texts, size):
    sets = {doc: shingle_set(text, size) for doc, text in texts.items()}
    group = {doc: doc for doc in sets}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            group[high] = low
    return {doc: (len(sets[doc]), root(doc), root(doc) == doc) for doc in sets}


def result(found):
    return {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in found.collect()}


def test_same_as_brute_force(documents):
    expected = brute_force({row.doc_id: row.text for row in documents.collect()}, 4)
    assert result(near_duplicates(documents, shingle_size=4)) == expected
    assert sum(not kept for *_, kept in expected.values()) > 0


def test_many_near_copies_of_one_text(spark):
    draw = random.Random(3)
    original = [f"w{draw.randrange(5000)}" for _ in range(120)]
    texts = {0: " ".join(original)}
    for doc in range(1, 150):
        words = list(original)
        for _ in range(draw.randrange(1, 6)):
            words[draw.randrange(120)] = f"new{draw.random()}"
        texts[doc] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert result(near_duplicates(docs, shingle_size=4)) == brute_force(texts, 4)


def test_links_in_a_dense_region_do_not_hang_on_places(spark):
    """Made-up copies of one text, and pairs a bit further from it that are alike only to each other."""
    draw = random.Random(8)
    original = [f"w{i}" for i in range(300)]

    def changed(words, places):
        return [f"new{draw.random()}" if at in places else word for at, word in enumerate(words)]

    texts = {doc: changed(original, {285}) for doc in range(100, 250)}
    for pair in range(20):
        places = draw.sample(range(5, 281, 5), 12)
        both = changed(original, places[:4])
        texts[pair] = changed(both, places[4:8])
        texts[300 + pair] = changed(both, places[8:])
    texts = {doc: " ".join(words) for doc, words in texts.items()}
    expected = brute_force(texts, 4)
    assert all(expected[300 + pair][1] == pair for pair in range(20)) and expected[249][1] == 100
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    # With nothing connected yet, the comparison with all sets must find every group by itself.
    none = docs.selectExpr("doc_id AS id", "doc_id AS component").limit(0)
    scattered = scattered_sets(shingle_sets(docs, 4, "doc_id", "text"), none, 9)
    links = links_between(docs.selectExpr("doc_id AS id", "text"), scattered, 4, 80)
    groups = {row.id: row.component for row in connected(links).collect()}
    assert {doc: groups.get(doc, doc) for doc in texts} == {doc: group for doc, (_, group, _) in expected.items()}


def test_odd_rows(odd):
    found = near_duplicates(odd)
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    rows = found.collect()
    assert len(rows) == 12
    by_id = {row.doc_id: row for row in rows}
    assert [by_id[i].component_id for i in (1, 2, 3, 4, 5, 6, 7, 8)] == [1, 1, 1, 4, 5, 6, 7, 8]
    assert [by_id[i].n_shingles for i in (4, 5, 6, 7, 8)] == [0, 0, 0, 1, 1]
    assert all(row.kept and row.component_id is None for row in rows if row.doc_id is None)
    assert near_duplicates(odd.limit(0)).count() == 0


def test_distant_neighbours_are_apart_and_may_be_alike(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join([*words[:380 - 2 * i], *(f"x{i}-{j}" for j in range(2 * i))]) for i in range(8)]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    sets = shingle_sets(docs, 5, "doc_id", "text")
    every = {(a, b) for a in range(8) for b in range(a + 1, 8)}
    one_each = distant_neighbours(sets.withColumn("component", F.col("id")), 7, 80)
    assert {tuple(row) for row in one_each.collect()} == every
    halves = distant_neighbours(sets.withColumn("component", F.col("id") % 2), 7, 80)
    assert {tuple(row) for row in halves.collect()} == {(a, b) for a, b in every if (a + b) % 2}
