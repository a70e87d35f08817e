"""Naming the licence that a notice in a text states.

A block that speaks of licensing is compressed with Zstandard several times,
each time with one licence wording as the compressor's dictionary; both are
lower-case words with one blank between them. The wording
that saves most bytes is the likeliest source. It counts only if the block's
words then differ from it in few places; those differences are reported. As
notices are wrapped over lines, a block may start at any line or sentence before
the word that speaks of licensing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Notices as projects write them, by SPDX identifier.
WORDINGS: list[tuple[str, str]] = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the Software "
            "without restriction, including without limitation the rights to use, copy, modify, merge, "
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
            "to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
                   "file except in compliance with the License."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the "
                         "terms of the GNU General Public License as published by the Free Software "
                         "Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0-only", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the "
                     "LICENSE file."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are "
                     "permitted provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted, provided that the above copyright notice and this permission "
            "notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or "
                "neighboring rights to this work."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]

_CUE = re.compile(r"(?i)licen[sc]e|copyright|permission (?:is|to)\b|redistribut|public domain")
_START = re.compile(r"\n|[.!?;]\s")
_WORD = re.compile(r"[\w.]*\w")


def _words(text: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(text)]


class LicenseMatcher:
    def __init__(self, wordings: list[tuple[str, str]], max_changed: float):
        self.max_changed = max_changed
        self.plain = zstandard.ZstdCompressor(level=3)
        self.known = []
        for name, wording in wordings:
            words = _words(wording)
            primer = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self.known.append((name, words, zstandard.ZstdCompressor(level=3, dict_data=primer)))
        self.longest = max((len(words) for _, words, _ in self.known), default=0)

    def notices(self, text: str) -> Iterator[tuple[int, int, str | None, int, int, str]]:
        """``(start, end, license, saved bytes, changed words, differences)`` per notice, left to right."""
        done = 0
        for cue in _CUE.finditer(text):
            if cue.start() < done:
                continue
            first = max(done, cue.start() - 400)
            starts = [stop.end() for stop in _START.finditer(text, first, cue.start())]
            if first == done:
                starts.insert(0, done)
            found = [notice for begin in starts or [first] if (notice := self.notice(text, begin, cue.end()))]
            if found:
                # The fewest changes for its length, then the longest wording, then the nearest start.
                *_, notice = max(found, key=lambda x: (-x[0], x[1], x[2][0]))
                yield notice
                done = notice[1]

    def notice(self, text: str, begin: int, reach: int) -> tuple[float, int, tuple] | None:
        """The notice that starts at ``begin`` and goes to ``reach`` at least, after its share of changed
        words and its wording's length."""
        spans = []
        for word in _WORD.finditer(text, begin):
            spans.append(word.span())
            if len(spans) >= self.longest:
                break
        there = [text[a:b].lower() for a, b in spans]
        best = None
        blocks: dict[int, tuple[bytes, int]] = {}
        for name, words, compressor in self.known:
            size = min(len(words), len(there))
            # With so few changes, one of the first words must stand near its place.
            few = int(self.max_changed * len(words))
            if not size or spans[size - 1][1] < reach or set(words[:few + 1]).isdisjoint(there[:2 * few + 1]):
                continue
            if size not in blocks:
                block = " ".join(there[:size]).encode("utf-8", "replace")
                blocks[size] = block, len(self.plain.compress(block))
            block, alone = blocks[size]
            saved = alone - len(compressor.compress(block))
            rank = (saved / len(block), len(words))
            if best is None or rank > best[0]:
                best = rank, name, words, size, saved
        if best is None:
            return None
        _, name, words, size, saved = best
        found = there[:size]
        edits = [edit for edit in SequenceMatcher(None, words, found, autojunk=False).get_opcodes()
                 if edit[0] != "equal"]
        changed = sum(max(b - a, d - c) for _, a, b, c, d in edits)
        if changed > self.max_changed * len(words):
            return None
        wording = "; ".join(f"{' '.join(words[a:b])} > {' '.join(found[c:d])}" for _, a, b, c, d in edits)
        return changed / len(words), len(words), (begin, spans[size - 1][1], name, saved, changed, wording)


def find_licenses(docs: DataFrame, wordings: list[tuple[str, str]] | None = None, max_changed: float = 0.1,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per licence notice: ``doc_id``, ``start`` and ``end`` (code points),
    ``license_id``, ``saved_bytes``, ``changed_words`` and ``differences``.

    A notice may differ from a known wording in ``max_changed`` of its words.
    Texts that are null, empty or without a notice give no row; repeated rows
    repeat theirs; other columns are ignored.
    """
    known = list(WORDINGS if wordings is None else wordings)
    id_type = docs.schema[id_col].dataType.simpleString()
    columns = ["doc_id", "start", "end", "license_id", "saved_bytes", "changed_words", "differences"]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = LicenseMatcher(known, max_changed)
        for batch in batches:
            rows = [(doc, *notice) for doc, text in zip(batch["id"], batch["text"], strict=True)
                    for notice in matcher.notices(text)]
            yield pd.DataFrame(rows, columns=columns)

    return docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        scan, f"doc_id {id_type}, start long, end long, license_id string, saved_bytes int, "
              "changed_words int, differences string")
