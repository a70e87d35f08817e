"""Seller influence against the linear equations that define it. All rows are made up."""

import datetime as dt
import random
from decimal import Decimal as D

import numpy as np
import pytest

from souk.plans.influence import JOIN_WITHIN_BLOCKS, dealt_firsts, gains, seller_influence_rank
from souk.session import session_settings
from souk.sources.schemas import SCHEMAS
from souk.sources.store import Store


def store_of(spark, purchases):
    """A store of ``(customer, seller, day)`` purchases, every one an order of its own."""
    orders = [(i, who, day and dt.datetime(2024, 1, day, i % 24), "placed", "card", None) for i, (who, _, day) in enumerate(purchases)]
    lines = [(i, i, 1, seller, 1, D("1.00"), D("1.00")) for i, (_, seller, _) in enumerate(purchases)]
    return Store.from_frames(spark, {
        "shop_orders": spark.createDataFrame(orders * 2, SCHEMAS["shop_orders"]),
        "order_items": spark.createDataFrame(lines * 2, SCHEMAS["order_items"])})


def ranked(spark, purchases):
    return {row.seller_id: (row.new_customers, row.influence)
            for row in seller_influence_rank(store_of(spark, purchases)).collect()}


def solved(purchases, damping=0.85):
    first = {}
    for who, seller, day in purchases:
        if None not in (who, seller, day):
            first[who, seller] = min(day, first.get((who, seller), day))
    sellers = sorted({seller for _, seller in first})
    n = len(sellers)
    led = np.array([[sum(first[w, s] < first[w, t] for w in {w for w, _ in first} if (w, s) in first and (w, t) in first)
                     for t in sellers] for s in sellers], float)
    flow = np.where(led.sum(0) > 0, led / np.maximum(led.sum(0), 1), 1 / n)
    influence = np.linalg.solve(np.eye(n) - damping * flow, np.full(n, (1 - damping) / n))
    new = [sum(s == seller and not any(w == who and first[w, t] < day for w, t in first) for (who, s), day in first.items())
           for seller in sellers]
    return dict(zip(sellers, zip(new, influence)))


def test_influence_solves_its_equations(spark):
    draw = random.Random(5)
    purchases = [(draw.randrange(12), draw.randrange(1, 9), draw.randrange(1, 12)) for _ in range(60)]
    purchases += [(50, 20, 3), (51, 20, 3), (51, 21, 3), (None, 22, 1), (52, None, 1), (53, 23, None)]
    got, want = ranked(spark, purchases), solved(purchases)
    assert got.keys() == want.keys()
    for seller, (new, influence) in want.items():
        assert got[seller][0] == new and got[seller][1] == pytest.approx(influence, rel=1e-8)
    assert sum(influence for _, influence in got.values()) == pytest.approx(1)


def test_no_sellers(spark):
    assert ranked(spark, [(None, 1, 1)]) == {}


def test_a_step_leaves_customers_where_they_are(spark):
    firsts = dealt_firsts(store_of(spark, [(1, 1, 1), (1, 2, 2), (2, 1, 3)]))
    try:
        firsts.count()
        scores = spark.sql("SELECT 1L AS seller_id, 1L AS led, 0.5D AS influence, sequence(0, 127) AS blocks")
        with session_settings(spark, JOIN_WITHIN_BLOCKS):
            plan = gains(firsts, scores)._jdf.queryExecution().executedPlan().toString()
        assert not [line for line in plan.splitlines() if "Exchange" in line and "customer_id" in line]
    finally:
        firsts.unpersist()
