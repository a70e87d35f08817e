"""Finding passages of benchmark items in documents, up to a share of edits.

An item of ``m`` characters may differ by ``k`` edits. Cut into ``k + 1``
pieces, at least one piece must then occur unchanged, so exact piece hits (found
for all items in one pass over a text) give every place worth a look. There the
edit distance is computed with Myers' bit-parallel algorithm.

Texts are compared as lower-case words with one blank between them, so case,
punctuation and line breaks never hide a passage.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(r"[^\W_]+")


def normalised(text: str | None) -> str:
    return " ".join(_WORD.findall((text or "").lower()))


def char_masks(pattern: str) -> dict[str, int]:
    """Per character, the bits of its positions in ``pattern``."""
    masks: dict[str, int] = defaultdict(int)
    for at, char in enumerate(pattern):
        masks[char] |= 1 << at
    return dict(masks)


def nearest(masks: dict[str, int], size: int, text: str, anchored: bool = False) -> tuple[int, int]:
    """The least edit distance of a pattern to a part of ``text``, and that part's end.

    The part may start anywhere, or only at the start of ``text`` if ``anchored``.
    """
    full, high = (1 << size) - 1, 1 << (size - 1)
    plus, minus, score = full, 0, size
    best, end = size, 0
    for at, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        vertical = equal | minus
        horizontal = (((equal & plus) + plus) ^ plus) | equal
        up = minus | (full & ~(horizontal | plus))
        down = plus & horizontal
        if up & high:
            score += 1
        elif down & high:
            score -= 1
        up = (up << 1) | anchored
        down <<= 1
        plus = (down | ~(vertical | up)) & full
        minus = up & vertical & full
        if score < best:
            best, end = score, at
    return best, end


class PieceIndex:
    """All pieces of a set of items in one automaton.

    Items and texts come with a blank at either end, so that an item does not match
    inside a word unless its edits allow for that.
    """

    def __init__(self, items: list[tuple[object, str]], edit_share: float):
        self.items = []
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for item, text in items:
            budget = int(edit_share * (len(text) - 2))
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                pieces[text[a:b]].append((len(self.items), a))
            self.items.append((item, text, budget, char_masks(text), char_masks(text[::-1])))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[object, int, int, int]]:
        """``(item, start, end, edits)`` of every passage, with the blanks around it."""
        hits: dict[int, set[int]] = defaultdict(set)
        for last, (size, places) in self.automaton.iter(text):
            for item, offset in places:
                hits[item].add(last + 1 - size - offset)
        for which, starts in hits.items():
            item, pattern, budget, masks, mirrored = self.items[which]
            windows: list[list[int]] = []
            for start in sorted(starts):
                if windows and start - windows[-1][1] <= 2 * budget:
                    windows[-1][1] = start
                else:
                    windows.append([start, start])
            for first, last in windows:
                begin = max(0, first - budget)
                part = text[begin:last + len(pattern) + budget]
                edits, end = nearest(masks, len(pattern), part)
                if edits <= budget:
                    _, length = nearest(mirrored, len(pattern), part[:end][::-1], anchored=True)
                    yield item, begin + end - length, begin + end, edits


def original_span(text: str, start: int, end: int) -> tuple[int, int]:
    """Where the words of ``normalised(text)[start:end]`` stand in ``text``."""
    at, first, last = 0, None, 0
    for word in _WORD.finditer(text):
        size = len(word.group().lower())
        if at + size > start and at < end:
            first = word.start() if first is None else first
            last = word.end()
        at += size + 1
        if at >= end:
            break
    return first or 0, last


def find_passages(docs: DataFrame, items: DataFrame, edit_share: float = 0.08,
                  block_chars: int = 4_000_000, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per passage of an item in a document: ``doc_id``, ``item_id``,
    ``start`` and ``end`` (code points in the document's text) and ``edits``.

    An item matches with up to ``edit_share`` of its characters edited; beginning or
    ending inside a word is one edit each. Items
    and documents without a word never match. Repeated rows of either side
    repeat their matches; other columns are ignored.

    Items are a query set held in every task. They go out in blocks of about
    ``block_chars`` characters, so a task's memory is bounded whatever their
    number; each block is one pass over the documents.
    """
    spark = docs.sparkSession
    wanted = items.where(F.col(item_text_col).isNotNull()).select(
        F.col(item_id_col).alias("id"), F.col(item_text_col).alias("text"))
    size = wanted.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // block_chars) or 1
    doc_type = docs.schema[id_col].dataType.simpleString()
    item_type = items.schema[item_id_col].dataType.simpleString()
    schema = f"doc_id {doc_type}, item_id {item_type}, start long, end long, edits int"
    texts = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def scan(block: int) -> DataFrame:
        part = wanted.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        sent = spark.sparkContext.broadcast(
            [(row.id, f" {text} ") for row in part.collect() if (text := normalised(row.text))])

        def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = PieceIndex(sent.value, edit_share) if sent.value else None
            for batch in batches if index else ():
                rows = [(doc, item, *original_span(text, start, end - 2), edits)
                        for doc, text in zip(batch["id"], batch["text"], strict=True)
                        for item, start, end, edits in index.matches(f" {normalised(text)} ")]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "start", "end", "edits"])

        return texts.mapInPandas(passages, schema)

    found = scan(0)
    for block in range(1, blocks):
        found = found.unionByName(scan(block))
    return found
