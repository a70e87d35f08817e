"""Removing passages that repeat an earlier one, sentence by sentence.

From every sentence on, the shortest run of several sentences with enough words
is hashed. Runs with the same hash are repeats of one passage wherever they
stand. The first of them, by document id and position, keeps its sentences;
those that any other run covers are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.words import sequence_hashes, word_spans
from souk.operators.skew import weighted_lookup_join
from souk.session import stored

_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?")] = True
_CLOSES = np.zeros(256, bool)
_CLOSES[list(b"\"')]")] = True
#: More words than this without an end are no sentence.
LONGEST = 64


def sentences(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' hashes, the index of each sentence's first word (and the number
    of words at the end), and the byte offset where each sentence starts (and the
    text's end).

    A sentence ends with a word that ends in a full stop, exclamation or
    question mark, also before a closing quote or bracket, or at a line feed.

    Text that goes on for over ``LONGEST`` words without an end, such as a list or
    code, has no sentences to go by. It is cut after about every eighth word,
    picked by its hash, so that a passage in it is cut alike wherever it begins;
    what is left of over ``LONGEST`` words, such as one word repeated, by counting.
    """
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    words, starts, ends = word_spans(raw)
    if not len(words):
        return words, np.zeros(1, np.int64), np.zeros(1, np.int64)
    lines = np.cumsum(raw == 10)
    last = _ENDS[raw[ends - 1]] | (_CLOSES[raw[ends - 1]] & _ENDS[raw[np.maximum(ends - 2, starts)]])
    last[:-1] |= lines[starts[1:]] > lines[ends[:-1] - 1]
    last[-1] = True
    sizes = np.diff(np.append(-1, np.flatnonzero(last)))
    last |= (np.repeat(sizes, sizes) > LONGEST) & (words & np.uint64(7) == 0)
    sizes = np.diff(np.append(-1, np.flatnonzero(last)))
    begins = np.repeat(np.cumsum(sizes) - sizes, sizes)
    last |= (np.arange(len(last)) - begins) % LONGEST == LONGEST - 1
    first = np.append(0, np.flatnonzero(last) + 1)
    return words, first, np.append(starts[first[:-1]], len(raw))


def runs(words: np.ndarray, first: np.ndarray, min_sentences: int, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Per sentence that starts a run, the run's hash; and how many sentences each run has.

    The last sentences of a text start no run once too few words are left.
    """
    begin = np.arange(len(first) - 1)
    end = np.maximum(begin + min_sentences, np.searchsorted(first, first[:-1] + min_words))
    end = end[end < len(first)]
    return sequence_hashes(words, first[:len(end)], first[end]).view(np.int64), end - begin[:len(end)]


def dedupe_spans(docs: DataFrame, min_sentences: int = 2, min_words: int = 20,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages removed from ``text_col``, and the columns
    ``n_sentences`` (before) and ``n_removed``.

    Words are compared with A-Z lower-cased; blanks between them don't matter.
    What is kept stays as written. A null text comes back null with no sentences.
    Rows without an id are compared with themselves only. Rows that share an id
    count as one document, so repeated rows don't remove each other. Columns of
    ``docs`` named like the two new ones are replaced.

    Each run is one small row per document; where it stands is found again when
    the text is edited. Repeats are found by a map-side count, and a passage that
    a large share of documents hold is broadcast back to them.
    """
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [np.unique(runs(*sentences(text)[:2], min_sentences, min_words)[0]) for text in batch["text"]]
            if own:
                yield pd.DataFrame({"id": np.repeat(batch["id"].to_numpy(), [len(keys) for keys in own]),
                                    "run": np.concatenate(own)})

    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    held = stored(texts.mapInPandas(hashed, f"id {id_type}, run long"), "sentence-runs")
    repeated = held.groupBy("run").agg(F.count("*").alias("n"), F.min("id").alias("first")).where("n > 1")
    later = weighted_lookup_join(
        held, repeated.withColumn("total", F.lit(held.count())), key="run", weight="n", total="total",
        payload=["first"], spread=["id"]).where(F.col("first") < F.col("id"))
    covered = later.groupBy("id").agg(F.collect_list("run").alias("runs"))

    @F.pandas_udf("text string, n_sentences int, n_removed int")
    def without(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
        out = []
        for text, held_before in zip(texts, gone, strict=True):
            words, first, offsets = sentences(text)
            keys, sizes = runs(words, first, min_sentences, min_words)
            repeat = np.ones(len(keys), bool)
            repeat[np.unique(keys, return_index=True)[1]] = False
            if held_before is not None:
                repeat |= np.isin(keys, held_before)
            count, removed = len(first) - 1, 0
            if repeat.any():
                begin = np.flatnonzero(repeat)
                change = np.bincount(begin, minlength=count + 1) - np.bincount(begin + sizes[begin], minlength=count + 1)
                keep = np.cumsum(change[:-1]) == 0
                removed = int(count - keep.sum())
                raw = text.encode("utf-8", "surrogatepass")
                text = b"".join(
                    [raw[:offsets[0]], *[raw[a:b] for a, b, k in zip(offsets[:-1], offsets[1:], keep, strict=True)
                                         if k]]).decode("utf-8", "surrogatepass")
            out.append((text, count, removed))
        return pd.DataFrame(out, columns=["text", "n_sentences", "n_removed"])

    rows = docs.select(F.struct("*").alias("row")).join(covered, F.col(f"row.`{id_col}`") == F.col("id"), "left")
    edited = rows.select("row", without(F.col(f"row.`{text_col}`"), F.col("runs")).alias("new"))
    added = ("n_sentences", "n_removed")
    return edited.select(
        *[F.col("new.text").alias(c) if c == text_col else F.col(f"row.`{c}`")
          for c in docs.columns if c not in added],
        *[F.col(f"new.{c}") for c in added])
