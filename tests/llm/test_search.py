import math
import re
from collections import Counter

import numpy as np

from souk.llm.queries import similar_documents
from souk.llm.search import Shard, _arrays, build_index, rounding, search
from souk.session import stored


def words(text):
    return Counter(re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def brute_force(texts, queries, k):
    """BM25 of every query with every document, all terms counted."""
    found = {doc: words(text) for doc, text in texts.items()}
    held = Counter(term for terms in found.values() for term in terms)
    mean = sum(sum(terms.values()) for terms in found.values()) / len(found)
    out = {}
    for query, text in queries.items():
        scores = []
        for doc, terms in found.items():
            norm = 1.2 * (0.25 + 0.75 * sum(terms.values()) / mean)
            parts = [math.log(1 + (len(found) - held[t] + 0.5) / (held[t] + 0.5)) * 2.2 * terms[t] / (terms[t] + norm)
                     for t in words(text) if t in terms]
            if parts:
                scores.append((-sum(parts), doc))
        out[query] = sorted(scores)[:k]
    return out


def test_same_as_scoring_every_document(documents):
    texts = {row.doc_id: row.text for row in documents.collect()}
    queries = documents.where("doc_id % 20 = 0")
    # Small shards, so that the merge matters; no query is reduced to fewer terms.
    index = build_index(documents, shard_words=5000).cache()
    assert index.count() > 5
    found = search(index, queries, k=7, max_terms=100_000)
    expected = brute_force(texts, {row.doc_id: row.text for row in queries.collect()}, 7)
    got = {query: [] for query in expected}
    for row in sorted(found.collect()):
        got[row.query_id].append(row.score)
        assert row.rank == len(got[row.query_id])
    for query, scores in expected.items():
        assert [round(x, 6) for x in got[query]] == [round(-x, 6) for x, _ in scores]


def test_every_word_of_a_long_query_counts(spark, data_dir, documents):
    texts = {row.doc_id: row.text for row in documents.collect()}
    queries = {doc: text for doc, text in texts.items() if doc % 20 == 0}
    assert max(len(words(text)) for text in queries.values()) > 100
    found = {}
    for row in sorted(similar_documents(spark, f"{data_dir}/sf0.001").collect()):
        found.setdefault(row.query_id, []).append(round(row.score, 6))
    assert found == {query: [round(-x, 6) for x, _ in scores] for query, scores in brute_force(texts, queries, 10).items()}


def test_common_words_and_blocks_of_queries(spark):
    """Made-up texts of few distinct words, so posting lists span many blocks."""
    texts = {i: " ".join(f"w{(i * j * j + j) % (3 + i % 40)}" for j in range(1, 4 + i % 23)) for i in range(1500)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    queries = {i: f"w{i} w{i + 1} w{2 * i} w39" for i in range(12)}
    asked = spark.createDataFrame(list(queries.items()), "doc_id long, text string")
    index = build_index(docs).cache()
    expected = brute_force(texts, queries, 10)
    for block in (20_000, 3):
        found = {}
        for row in sorted(search(index, asked, block_queries=block).collect()):
            found.setdefault(row.query_id, []).append((row.doc_id, round(row.score, 6)))
        assert {q: [s for _, s in hits] for q, hits in found.items()} == {
            q: [round(-s, 6) for s, _ in hits] for q, hits in expected.items()}


def test_blocks_out_of_reach_are_passed_over(spark):
    """Made-up texts of four vocabularies; a query reaches one of them."""
    texts = {i: " ".join(f"{'abcd'[i % 4]}{(i * j * j + j) % 30}" for j in range(60)) for i in range(4000)}
    row = build_index(spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1)).first()
    arrays = _arrays(row)
    shard = Shard(arrays, np.ones(len(arrays["terms"])), 60.0)
    terms = np.unique(shard.terms_of[shard.starts[0]:shard.starts[1]])
    best = shard.add_best(terms, next(shard.rough_scores([terms], np.zeros(1))), 10, [])
    assert shard.passed == 0
    least = np.array([min(best)[0] * rounding(len(terms))])
    assert shard.add_best(terms, next(shard.rough_scores([terms], least)), 10, []) == best
    assert shard.passed > 0.7 * len(shard.blocks)


def test_odd_rows(odd):
    index = build_index(odd).cache()
    found = search(index, odd.where("doc_id IN (1, 4, 5, 6, 7)")).collect()
    assert {row.query_id for row in found} == {1, 7}
    assert [row.doc_id for row in sorted(found) if row.query_id == 7] == [7, 1, 2, 3, 3]
    assert search(index, odd.limit(0)).count() == 0
    assert search(build_index(odd.limit(0)), odd).count() == 0


def test_shards_of_one_file_are_scored_one_at_a_time(spark, documents, monkeypatch):
    index = stored(build_index(documents, shard_words=5000).coalesce(1), "one-file-index")
    assert index.count() > 5
    batches = []
    original = type(index).mapInPandas

    def counted(self, function, schema, *args, **kwargs):
        if "ends" in self.columns:
            batches.append(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
        return original(self, function, schema, *args, **kwargs)

    monkeypatch.setattr(type(index), "mapInPandas", counted)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    search(index, documents.where("doc_id % 20 = 0"), k=3).count()
    assert batches == ["1", "1"]
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before
