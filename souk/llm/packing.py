"""Packing token pieces into sequences of fixed capacity with little waste.

Pieces of one length are interchangeable, so how to pack depends only on how
many pieces there are of each length: at most ``capacity`` numbers, whatever the
amount of data. From them a plan is made by bin completion: the largest piece
left is completed by a filling that no other filling dominates, and branch and
bound searches over the fillings, starting from the best-fit packing as the
incumbent. A filling is applied to as many sequences at once as the counts
allow. Spark counts the lengths, numbers the pieces within each length, and
looks up each piece's place in the plan.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.operators.ranking import row_numbers
from souk.session import stored

#: So many blanks in a row are left to the slower tokenizer.
LONG_BLANK = 500_000
#: How often a filling is used, and its ``(length, pieces)`` pairs.
Pattern = tuple[int, list[tuple[int, int]]]


def least_sequences(counts: np.ndarray) -> int:
    """A lower bound of the sequences needed for ``counts[length]`` pieces.

    Pieces over ``capacity - small`` share a sequence with none of length
    ``small`` or more; what the others need beyond the room left by pieces over
    half the capacity needs sequences of its own.
    """
    capacity = len(counts) - 1
    sizes = counts * np.arange(capacity + 1)
    number, volume = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(sizes))
    half, best = capacity // 2, 0
    for small in range(half + 1):
        alone = number[-1] - number[capacity - small + 1]
        large = number[capacity - small + 1] - number[half + 1]
        room = large * capacity - (volume[capacity - small + 1] - volume[half + 1])
        rest = volume[half + 1] - volume[small]
        best = max(best, alone + large + max(0, -(-(rest - room) // capacity)))
    return int(best)


def fillings(counts: np.ndarray, room: int, limit: int) -> list[list[int]]:
    """Undominated fillings of ``room`` from the pieces left, the fullest first, at most ``limit``.

    A filling is dominated if merging some of its pieces gives another one's
    piece: the smaller pieces would fit wherever that piece goes instead. So one
    piece of exactly ``room`` is the only choice, and of fillings equally full
    those of few, large pieces come first.
    """
    there = np.flatnonzero(counts[:room + 1])
    if not len(there):
        return [[]]
    if there[-1] == room:
        return [[room]]
    found: dict[int, list[int]] = {int(there[-1]): [int(there[-1])]}
    smallest = int(there[0])
    for first in there[::-1][:64].tolist():
        left = room - first
        if left < smallest:
            continue
        second = there[:np.searchsorted(there, min(left, first), side="right")]
        if not len(second):
            continue
        pick = int(second[-1])
        if pick == first and counts[first] < 2:
            pick = int(second[-2]) if len(second) > 1 else 0
        if not pick:
            continue
        filling, left = [first, pick], left - pick
        while left >= smallest:
            more = there[:np.searchsorted(there, min(left, filling[-1]), side="right")]
            piece = next((int(x) for x in more[::-1][:4] if counts[x] > filling.count(x)), 0)
            if not piece:
                break
            filling.append(piece)
            left -= piece
        found.setdefault(room - left, filling)
        if not left:
            break
    return [found[total] for total in sorted(found, reverse=True)[:limit]]


def _dive(counts: np.ndarray, choose) -> tuple[int, list[Pattern]]:
    """A whole packing: complete the largest piece left by ``choose``, as often as the counts allow."""
    counts, capacity, used, plan = counts.copy(), len(counts) - 1, 0, []
    while (left := np.flatnonzero(counts)).size:
        largest = int(left[-1])
        counts[largest] -= 1
        pieces = [largest, *choose(counts, capacity - largest, len(plan))]
        counts[largest] += 1
        sizes, per = np.unique(pieces, return_counts=True)
        times = int((counts[sizes] // per).min())
        counts[sizes] -= per * times
        used += times
        plan.append((times, list(zip(sizes.tolist(), per.tolist(), strict=True))))
    return used, plan


def _best_fit(counts: np.ndarray, room: int, _: int) -> list[int]:
    out: list[int] = []
    while room > 0:
        fits = np.flatnonzero(counts[:room + 1])
        piece = next((int(x) for x in fits[::-1] if counts[x] > out.count(x)), 0)
        if not piece:
            break
        out.append(piece)
        room -= piece
    return out


def plan_sequences(counts: np.ndarray, tries: int = 32) -> list[Pattern]:
    """Patterns that use up ``counts`` (pieces per length, ``capacity + 1`` numbers).

    The search goes depth first. Its first descent takes the fullest filling
    everywhere; later ones take the next filling at one branching point, those
    with the largest pieces first, as their waste binds most. It ends when the
    incumbent meets the lower bound, or after ``tries`` descents.
    """
    bound = least_sequences(counts)
    best, plan = _dive(counts, _best_fit)
    capacity, total = len(counts) - 1, int((counts * np.arange(len(counts))).sum())
    for turn in range(tries):
        if best <= bound:
            break
        spare = (best - 1) * capacity - total  # the waste a better packing may have

        def choose(left: np.ndarray, room: int, depth: int, turn: int = turn, spare: int = spare) -> list[int]:
            options = [f for f in fillings(left, room, 2) if room - sum(f) <= max(spare, 0)]
            options = options or fillings(left, room, 1)
            return options[1 if depth == turn - 1 and len(options) > 1 else 0]

        used, found = _dive(counts, choose)
        if used < best:
            best, plan = used, found
    return plan


def pack(pieces: DataFrame, capacity: int, order: list[str], length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: each piece's sequence and its place there.

    The pieces of a sequence follow each other without a gap from 0 and sum to
    at most ``capacity``. ``order`` names columns that tell pieces of one length
    apart; ties are broken either way. Lengths must be from 1 to ``capacity``.
    Columns of ``pieces`` named like the new ones are replaced.

    The pieces are written once. Only their lengths and ``order`` are sorted and
    numbered; what else they carry, such as token ids, moves once to its place.
    """
    pieces = pieces.drop("sequence_id", "offset")
    columns = pieces.columns
    pieces = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy(F.col(length_col).alias("length")).count().collect():  # at most ``capacity`` rows
        counts[row["length"]] = row["count"]
    plan = plan_sequences(counts)

    # Pieces numbered by length fill the plan's slots of that length in turn.
    next_of, slots, sequence = np.append(0, np.cumsum(counts))[:-1], [], 0
    for times, parts in plan:
        offset = 0
        for length, per in parts:
            slots.append((next_of[length], sequence, per, offset, length))
            next_of[length] += times * per
            offset += length * per
        sequence += times
    table = np.array(sorted(slots), np.int64).reshape(-1, 5)

    @F.pandas_udf("sequence_id long, offset long")
    def place(number: pd.Series) -> pd.DataFrame:
        at = number.to_numpy() - 1
        first, sequence, per, offset, length = table[
            np.searchsorted(table[:, 0], at, side="right") - 1].T
        return pd.DataFrame({"sequence_id": sequence + (at - first) // per,
                             "offset": offset + (at - first) % per * length})

    keys = [length_col, *order, "_row"]
    numbered = row_numbers(pieces.select(keys), [F.col(c) for c in keys], name="_number", dtype="long")
    places = numbered.select("_row", place("_number").alias("_place"))
    return pieces.join(places, "_row").select(*columns, "_place.*")


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of each document in pieces of at most ``capacity``.

    A document's ids are those of its text and ``end_id``; a null text counts as
    empty. Only longer documents are cut, and then the first piece takes the
    remainder, so all others are full. Returns ``doc_id``, ``piece`` (from 0),
    ``start`` (ids before it), ``length`` and ``ids`` (little-endian unsigned
    32-bit). Other columns are left out; repeated rows give repeated pieces.

    ``tokenizer_file`` holds byte-level BPE ranks (``.tiktoken``), readable at
    that path on every executor. A ``.json`` file of the same name beside it
    lists the added tokens, which have an id of their own wherever they stand.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = bpe_encoder(tokenizer_file)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"], strict=True):
                ids = np.array([*encode(text or ""), end_id], "<u4")
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                rows += [(doc, n, a, b - a, ids[a:b].tobytes())
                         for n, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(cut, schema)


def bpe_encoder(path: str):
    """The encoding function of a byte-level BPE vocabulary with its added tokens."""
    import base64
    import json

    import tiktoken
    from tokenizers import Tokenizer

    about = os.path.splitext(path)[0] + ".json"
    pattern = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    added = {}
    if os.path.exists(about):
        with open(about, encoding="utf-8") as file:
            added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    encoding = tiktoken.Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens=added)

    def encode(text: str) -> list[int]:
        # The fast encoder gives up on about a million blanks in a row.
        if len(text) > LONG_BLANK and re.search(rf"\s{{{LONG_BLANK}}}", text):
            return Tokenizer.from_file(about).encode(text, add_special_tokens=False).ids
        if any(token in text for token in added):
            return encoding.encode(text, allowed_special="all")
        return encoding.encode_ordinary(text)

    return encode


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Every piece of every document with its ``ids_crc32``, ``sequence_id`` and
    ``offset``; with the token ids themselves if ``with_ids``."""
    pieces = token_pieces(docs, tokenizer_file, capacity, end_id, id_col, text_col)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids"))
    return pack(pieces if with_ids else pieces.drop("ids"), capacity, order=["doc_id", "piece"])
