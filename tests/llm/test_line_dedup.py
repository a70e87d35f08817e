import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from souk.llm.line_dedup import dedupe_lines

BLANKS = " \t\n\x0b\x0c\r"
LOWER = {c: c + 32 for c in range(65, 91)}


def brute_force(texts, min_chars=20, min_docs=3):
    holders = defaultdict(set)
    for doc, text in texts.items():
        for line in (text or "").split("\n"):
            key = line.strip(BLANKS).translate(LOWER)
            if len(key) >= min_chars:
                holders[key].add(doc)
    out = {}
    for doc, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines
                if len(h := holders.get(line.strip(BLANKS).translate(LOWER), ())) < min_docs or doc == max(h)]
        out[doc] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return out


def test_same_as_brute_force(documents):
    found = dedupe_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256)).collect()
    expected = brute_force({row.doc_id: row.text for row in documents.collect()})
    assert {row[0]: tuple(row[1:]) for row in found} == expected
    assert sum(row.n_dropped for row in found) > 0


def test_keys_ignore_blanks_and_ascii_case(spark):
    lines = ["  A shared line of text É\r", "a SHARED line of text É", "a shared line of text É\t", "a shared line of text é"]
    docs = spark.createDataFrame([(i, f"{line}\nown {i}") for i, line in enumerate(lines)], "doc_id long, text string")
    found = {row.doc_id: row.text for row in dedupe_lines(docs).collect()}
    assert found == {0: "own 0", 1: "own 1", 2: f"{lines[2]}\nown 2", 3: f"{lines[3]}\nown 3"}


def test_odd_rows(odd):
    found = dedupe_lines(odd)
    assert found.columns == [*odd.columns, "n_lines", "n_dropped"]
    rows = found.collect()
    assert len(rows) == 12
    assert {row.n_dropped for row in rows if row.doc_id in (1, 2)} == {2}
    assert {row.n_dropped for row in rows if row.doc_id not in (1, 2)} == {0}
    assert {(row.text, row.n_lines) for row in rows if row.doc_id in (4, 5)} == {("", 1)}
    assert dedupe_lines(odd.limit(0)).count() == 0
