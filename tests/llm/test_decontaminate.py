import random

from hypothesis import given
from hypothesis import strategies as st

from souk.llm.decontaminate import char_masks, find_passages, nearest


def plain_distance(pattern, text, anchored):
    row = list(range(len(text) + 1)) if anchored else [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (a != b)))
    return min(row)


@given(st.text("ab ", min_size=1, max_size=70), st.text("ab ", max_size=90), st.booleans())
def test_distance_is_exact(pattern, text, anchored):
    assert nearest(char_masks(pattern), len(pattern), text, anchored)[0] == plain_distance(pattern, text, anchored)


def test_finds_edited_passages(spark):
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdefghij", k=draw.randrange(2, 9))) for _ in range(4000)]
    item = " ".join(words[:40])
    edited = list(item)
    for at in range(10, len(item), len(item) // 9):
        edited[at] = "z"
    clean = " ".join(words[100:900])
    docs = spark.createDataFrame([
        (1, f"{clean} {item} {clean}"), (2, f"{clean}\n{item.upper().replace(' ', ' - ')}."),
        (3, f"{clean} {''.join(edited)} {clean}"), (4, clean), (5, " ".join(words[:20]) + clean), (6, None), (7, "")],
        "doc_id long, text string")
    items = spark.createDataFrame([(10, item), (11, None), (12, " .. "), (13, " ".join(words[2000:2040]))],
                                  "item_id long, text string")
    found = {row.doc_id: row for row in find_passages(docs, items).collect()}
    assert set(found) == {1, 2, 3}
    assert {row.item_id for row in found.values()} == {10}
    assert (found[1].start, found[1].end, found[1].edits) == (len(clean) + 1, len(clean) + 1 + len(item), 0)
    assert found[2].edits == 0 and found[3].edits > 4
    small_blocks = find_passages(docs, items, block_chars=100)
    assert sorted(small_blocks.collect()) == sorted(found.values())


def test_matches_whole_words(spark):
    docs = spark.createDataFrame([(1, "my eyes hurt"), (2, "He said: Yes!"), (3, "that stands here"),
                                  (4, "it withstands heretics")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "yes"), (2, "stands here")], "item_id long, text string")
    got = {(row.doc_id, row.item_id, row.start, row.end, row.edits) for row in find_passages(docs, items).collect()}
    assert got == {(2, 1, 9, 12, 0), (3, 2, 5, 16, 0)}


def test_equals_searching_every_place(spark):
    """Every item against every text by the plain distance, on made-up texts."""
    draw = random.Random(8)
    items = [" ".join(draw.choices(["ab", "abc", "b", "cab", "ca"], k=draw.randrange(3, 9))) for _ in range(12)]
    texts = []
    for _ in range(80):
        text = " ".join(draw.choices(["ab", "abc", "b", "cab", "ca", "xyz", "zzz"], k=12))
        kept = list(draw.choice(items))
        for _ in range(draw.randrange(3)):
            kept[draw.randrange(len(kept))] = draw.choice("abz")
        texts.append(f"{text} {''.join(kept)} {text}" if draw.random() < 0.7 else text)
    want = {(doc, item) for doc, text in enumerate(texts) for item, pattern in enumerate(items)
            if plain_distance(f" {pattern} ", f" {text} ", False) <= int(0.1 * len(pattern))}
    found = find_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                          spark.createDataFrame(list(enumerate(items)), "item_id long, text string"), edit_share=0.1)
    assert {(row.doc_id, row.item_id) for row in found.collect()} == want and len(want) > 30


def test_odd_rows(odd):
    items = odd.selectExpr("doc_id AS item_id", "text").where("item_id = 1")
    assert sorted(str(row.doc_id) for row in find_passages(odd, items).collect()) == ["1", "2", "3", "3", "None"]
    assert find_passages(odd.limit(0), items).count() == 0
    assert find_passages(odd, items.limit(0)).count() == 0
