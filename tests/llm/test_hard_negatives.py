"""Hard negatives against a comparison of every anchor with every row, on made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from souk.llm import hard_negatives as mining
from souk.llm.hard_negatives import Tree, hard_negatives, tiled

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def brute_force(rows, anchors, low_percent=80):
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v, label in usable:
        if i not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w, strict=False)), j, other) for j, w, other in usable if j != i)
        for s, positive, _ in [x for x in scored if x[2] == label][:5]:
            fit = [x for x in scored if x[2] != label and low_percent * -s <= 100 * -x[0] <= 100 * -s][:5]
            out += [(i, positive, rank, j, -s, -n) for rank, (n, j, _) in enumerate(fit, 1)]
    return sorted(out)


def made_up(n, width, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # Every fourth vector is a copy of a few, so that scores tie.
        own = random.Random(i % 3) if i % 4 == 0 else rng
        rows.append((i, [round(own.gauss(0.1, 0.3), 2) for _ in range(width)], rng.randrange(4), "x"))
    return rows


@pytest.mark.parametrize("width", [2, 16])
def test_equals_comparing_all(spark, monkeypatch, width):
    monkeypatch.setattr(mining, "SENT_ANCHORS", 20)
    rows = made_up(400, width, width)
    rows += [(1000, None, 1, "x"), (1010, [None] * width, 1, "x"), (1020, [math.nan] * width, 1, "x"),
             (1030, [math.inf] * width, 1, "x"), (None, [0.5] * width, 1, "x"), (1040, [0.5] * width, None, "x"),
             (1050, [0.5], 1, "x"), (1060, [], 2, "x")]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = brute_force(rows, range(0, 2000, 10))
    assert len(want) > 100
    assert sorted(map(tuple, got.collect())) == want


def test_no_rows(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).collect() == []


def test_search_leaves_out_boxes(monkeypatch):
    monkeypatch.setattr(mining, "LEAF", 16)
    monkeypatch.setattr(mining, "FANOUT", 4)
    rng = np.random.default_rng(4)
    vectors = np.floor(rng.normal(size=(4000, 2)) * 256)
    order = tiled(vectors, mining.LEAF)
    assert sorted(order) == list(range(4000))
    tree = Tree(order, np.zeros(4000, np.int64), vectors[order])
    opened = {}
    best = tree.search(-1, np.array([200.0, -30.0]), 5, -np.inf, np.inf, 0, True, opened)
    scores = vectors @ np.array([200.0, -30.0])
    assert sorted(best, reverse=True) == sorted(((int(s), -i) for i, s in enumerate(scores)), reverse=True)[:5]
    assert len(opened) < len(tree.starts) / 4
