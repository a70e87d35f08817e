"""Periodic runs against a search of every lag, on made-up words."""

import random

import numpy as np
import pytest

from souk.llm.periodic_runs import collapse_runs, periodic_runs


def every_lag(words, min_length):
    """All runs by comparing the words with themselves at every lag."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        start = None
        for i in range(lag, len(words) + 1):
            same = i < len(words) and words[i] == words[i - lag]
            if same and start is None:
                start = i
            if not same and start is not None:
                length = i - start + lag
                if length >= max(2 * lag, min_length):
                    found.setdefault((start - lag, length), lag)
                start = None
    return sorted((start, length, lag) for (start, length), lag in found.items())


def texts():
    rng = random.Random(5)
    for case in range(400):
        letters = rng.choice([1, 2, 2, 3, 20])
        words = [rng.randrange(letters) for _ in range(rng.randrange(0, 90))]
        for _ in range(rng.randrange(4)):
            unit = [rng.randrange(letters + 3) for _ in range(rng.randrange(1, 40))]
            if rng.random() < 0.4:  # loops inside a loop
                unit = unit[:5] * rng.randrange(2, 9) + unit
            words += (unit * 12)[:rng.randrange(1, 6 * len(unit))]
        yield words
    for inner in (7, 12, 30):
        yield ([0] * inner + [1]) * 9 + [0, 1] * inner + [0] * inner


@pytest.mark.parametrize("min_length", [12, 2, 5])
def test_equals_every_lag(min_length):
    for words in texts():
        assert periodic_runs(np.array(words, np.int64), min_length) == every_lag(words, min_length), words


def test_long_loops_take_little_time():
    assert periodic_runs(np.zeros(300_000, np.int64)) == [(0, 300_000, 1)]
    unit = np.random.default_rng(1).integers(0, 50_000, 30_000)
    assert periodic_runs(np.tile(unit, 10)) == [(0, 300_000, 30_000)]


def test_collapsed_text(spark):
    loop = "one two three " * 5
    rows = [(1, f"Start\n{loop}end", 7), (2, None, 7), (2, " \t ", 7), (None, "No repeats in this one.", 7), (1, "a " * 11, 7)]
    got = [tuple(row) for row in collapse_runs(
        spark.createDataFrame(rows, "id long, text string, n_words long")).select("id", "runs", "n_words", "collapsed").collect()]
    assert got == [
        (1, [(1, 15, 3)], 17, "Start one two three end"), (2, [], 0, ""), (2, [], 0, ""),
        (None, [], 5, "No repeats in this one."), (1, [], 11, " ".join("a" * 11))]


def test_odd_rows(odd):
    got = collapse_runs(odd)
    assert got.columns == [*odd.columns, "runs", "n_words", "collapsed"]
    rows = got.collect()
    assert len(rows) == 12
    assert [(row.runs, row.collapsed) for row in rows if row.doc_id == 8] == [([(0, 60_000, 1)], "long")]
    assert collapse_runs(odd.limit(0)).count() == 0
