import random
import re

from souk.llm.licenses import find_licenses
from souk.llm.span_dedup import dedupe_spans


def prose(draw, sentences):
    return [" ".join(f"{draw.choice('abcdefgh')}{draw.randrange(9999)}" for _ in range(draw.randrange(6, 14))) + "."
            for _ in range(sentences)]


def test_later_passages_go_and_the_rest_stays(spark):
    draw = random.Random(4)
    passage = prose(draw, 7)
    texts, expected = {}, {}
    for doc in range(30):
        own = prose(draw, 12)
        shared = passage if doc % 3 == 0 else []
        texts[doc] = " ".join([*own[:6], *shared, *own[6:]])
        expected[doc] = texts[doc] if doc == 0 else " ".join(own)
    # The same words in another case and with other blanks are the same passage.
    texts[30], expected[30] = "Own start here.\n" + "\n ".join(passage).upper(), "Own start here.\n"
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = dedupe_spans(docs).collect()
    assert {row.doc_id: row.text for row in rows} == expected
    assert {row.doc_id for row in rows if row.n_removed} == {*range(3, 30, 3), 30}


def covered_sentences(texts, min_sentences, min_words):
    """Per text, how many sentences it has and those that a repeated run covers, by comparing all runs as text."""
    seen, out = set(), []
    for text in texts:
        sentences = [s.lower().split() for s in re.findall(r"[^.!?\n]+[.!?\n]?", text) if s.split()]
        gone, own = set(), set()
        for begin in range(len(sentences)):
            for end in range(begin + min_sentences, len(sentences) + 1):
                run = [w for s in sentences[begin:end] for w in s]
                if len(run) >= min_words:
                    if (key := " ".join(run)) in seen or key in own:
                        gone |= set(range(begin, end))
                    own.add(key)
                    break
        seen |= own
        out.append((len(sentences), len(gone)))
    return out


def test_equals_comparing_all_runs(spark):
    draw = random.Random(6)
    known = [" ".join(draw.choices("abcdefg", k=draw.randrange(1, 9))) + draw.choice([".", "!", "?", "\n"]) for _ in range(25)]
    texts = [" ".join(draw.choices(known, k=draw.randrange(1, 30))) for _ in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = dedupe_spans(docs, min_sentences=2, min_words=12).orderBy("doc_id").collect()
    assert [(row.n_sentences, row.n_removed) for row in rows] == covered_sentences(texts, 2, 12)


def test_a_passage_without_full_stops(spark):
    draw = random.Random(5)
    words = [f"w{draw.randrange(10 ** 6)}" for _ in range(400)]
    docs = spark.createDataFrame([(i, " ".join([f"x{i}y{j}" for j in range(60)] + words + [f"z{i}{j}" for j in range(60)]))
                                  for i in range(2)], "doc_id long, text string")
    first, second = (row.text.split() for row in dedupe_spans(docs).orderBy("doc_id").collect())
    assert len(first) == 520
    assert len(second) < 200 and len([w for w in second if w[0] in "xz"]) == 120


def test_spans_of_odd_rows(odd):
    found = dedupe_spans(odd, min_sentences=2, min_words=8)
    assert found.columns == [*odd.columns, "n_sentences", "n_removed"]
    rows = found.collect()
    assert len(rows) == 12
    assert {row.doc_id for row in rows if row.n_removed} == {2, 3, 8}
    assert {(row.text, row.n_sentences) for row in rows if row.doc_id == 4} == {(None, 0)}
    assert dedupe_spans(odd.limit(0)).count() == 0


def test_license_notices(spark):
    texts = {
        1: "Some words first.\nLicensed under the Apache License, Version 2.0.\nMore words.",
        2: "RELEASED under the  mit license", 3: "He lost his driving licence in the rain that day and walked home.",
        4: "Text. This work is licensed under the GNU General Public License, version 2. Text.",
        5: "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
           "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
           "(at your choice) any later version.",
        6: "Licensed under CC BY-NC 4.0.\nReleased under the MIT License.", 7: "Licence", 8: None,
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = find_licenses(docs).orderBy("doc_id", "start").collect()
    assert [(row.doc_id, row.license_id) for row in rows] == [
        (1, "Apache-2.0"), (2, "MIT"), (4, "GPL-2.0-only"), (5, "GPL-3.0-or-later"), (6, "CC-BY-NC-4.0"), (6, "MIT")]
    assert texts[1][rows[0].start:rows[0].end] == "Licensed under the Apache License, Version 2.0"
    assert (rows[3].changed_words, rows[3].differences) == (1, "option > choice")


def test_notices_wrapped_over_lines(spark):
    texts = {
        1: "// Some words first.\n// Use of this source code is governed by a BSD-style\n"
           "// license that can be found in the LICENSE file.\nint main;",
        2: "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. */",
        3: "# This work is\n# licensed under the GNU General Public\n# License, version 2.\n# Released under the\n# MIT License.",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = find_licenses(docs).orderBy("doc_id", "start").collect()
    assert [(row.doc_id, row.license_id, row.changed_words) for row in rows] == [
        (1, "BSD-3-Clause", 0), (2, "MPL-2.0", 0), (3, "GPL-2.0-only", 0), (3, "MIT", 0)]
    assert texts[1][rows[0].start:rows[0].end].split()[1] == "Use"


def test_licenses_of_odd_rows(odd):
    assert find_licenses(odd).count() == 0
    assert find_licenses(odd.limit(0)).count() == 0
