"""Finding stretches of text that repeat with a period, such as looping model output.

A run is a stretch of consecutive words in which words one period apart are
identical, at least two periods long, that no neighbouring word extends. A text is
read word by word. Each earlier occurrence of the current words lies some lag back;
the match length of that lag grows by one. A lag that stops matching ends a
stretch, and one that was long enough is a run, known as soon as it ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN = "struct<start:long,length:long,period:long>"


def _pair_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A number for every pair of numbers; equal pairs get the same."""
    return np.unique(left * (int(right.max()) + 1) + right, return_inverse=True)[1]


def _group_names(words: np.ndarray, width: int) -> np.ndarray:
    """A number for the ``width`` words from each place on; equal groups get the same."""
    names, size = words, 1
    while size < width:
        step = min(size, width - size)
        names, size = _pair_names(names[:-step], names[step:]), size + step
    return names


def _previous(names: np.ndarray) -> np.ndarray:
    """The last earlier place of each place's group, or -1."""
    order = np.argsort(names, kind="stable")
    same = names[order[1:]] == names[order[:-1]]
    before = np.full(len(names), -1)
    before[order[1:][same]] = order[:-1][same]
    return before


def periodic_runs(words: np.ndarray, min_length: int = 12) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run with ``min_length`` words and two periods or more.

    ``words`` are numbers from 0, equal for equal words. ``period`` is the smallest
    of its run. Runs are ordered by start, then period.

    A run matches itself over at least one period and half of ``min_length`` words,
    so occurrences are looked up for groups of that many words: short lags by short
    groups, then twice as long lags by twice as long groups, each within its own
    range of lags only. Words without such an earlier occurrence cost nothing.
    Inside a run already found, longer lags would only find that run again and are
    passed over.
    """
    width = (min_length + 1) // 2
    found: dict[tuple[int, int], int] = {}
    if len(words) < max(2, min_length):
        return []
    names, low, high = _group_names(words, width), 1, 2 * width
    while True:
        before = _previous(names)
        if before.max() < 0:
            break
        # The last occurrence that is not in the same, shorter-period run.
        outside = before.copy()
        for (start, length), period in found.items():
            if 2 * period <= width <= length:
                inside = np.arange(start, start + length - width + 1)
                outside[inside] = before[start + (inside - start) % period]
        near = np.flatnonzero((outside >= 0) & (np.arange(len(names)) - outside < high))
        _matching_lags(near.tolist(), before.tolist(), outside.tolist(), low, high, width, min_length, found)
        if 2 * high > len(words):
            break
        names = _pair_names(names[:-width], names[width:])
        low, width, high = high, 2 * width, 2 * high
    return sorted((start, length, period) for (start, length), period in found.items())


def _matching_lags(places: list[int], before: list[int], outside: list[int], low: int, high: int, width: int,
                   min_length: int, found: dict[tuple[int, int], int]) -> None:
    """Follow the lags from ``low`` to under ``high`` through ``places`` and add the runs to ``found``."""
    active: dict[int, int] = {}

    def ended(last: int, lags: Iterator[int]) -> None:
        for lag in sorted(lags):
            matched = active[lag] + width - 1
            if matched >= lag and matched + lag >= min_length:
                # A multiple of a run's period matches over the same words; the smallest came first.
                found.setdefault((last - active[lag] + 1 - lag, matched + lag), lag)

    last = -1
    for place in places:
        if place != last + 1:
            ended(last, active)
            active = {}
        now, earlier = {}, outside[place]
        while earlier >= 0 and place - earlier < high:
            lag = place - earlier
            if lag >= low:
                now[lag] = active.get(lag, 0) + 1
            earlier = before[earlier]
        if len(active) > 0:
            ended(last, active.keys() - now.keys())
        active, last = now, place
    ended(last, active)


def collapse_runs(docs: DataFrame, min_length: int = 12, text_col: str = "text") -> DataFrame:
    """``docs`` with ``runs``, ordered by start and period, ``n_words``, and ``collapsed``:
    the words without those that any run repeats after its first period, joined by one space.

    Words are separated by ASCII blanks, compared as written and numbered from 0. A
    null or blank text has no words, no runs and an empty ``collapsed``. Each row is
    treated alone, so repeated rows and ids change nothing. Columns of ``docs`` named
    like the new ones are replaced; all others are kept.
    """
    @F.pandas_udf(f"runs array<{RUN}>, n_words long, collapsed string")
    def collapse(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            words = (text or "").encode("utf-8", "surrogatepass").split()
            numbers: dict[bytes, int] = {}
            runs = periodic_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64), min_length)
            kept = words
            if runs:
                change = np.zeros(len(words) + 1, np.int64)
                for start, length, period in runs:
                    change[start + period] += 1
                    change[start + length] -= 1
                kept = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            out.append(([dict(zip(("start", "length", "period"), run, strict=True)) for run in runs], len(words),
                        b" ".join(kept).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(out, columns=["runs", "n_words", "collapsed"])

    added = ("runs", "n_words", "collapsed")
    return docs.select(F.struct("*").alias("row")).select("row", collapse(F.col(f"row.`{text_col}`")).alias("new")).select(
        *[F.col(f"row.`{c}`") for c in docs.columns if c not in added], *[F.col(f"new.{c}") for c in added])
