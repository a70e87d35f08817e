"""Estimates stay within their stated bounds; samples are repeatable.

Each estimate is compared with a brute-force exact computation over the
sf0.01 tables and the small copy with odd rows.
"""

import datetime as dt
import math
import os
from decimal import Decimal as D

import pytest
from golden import golden_store
from sql_check import duck

from souk import Store
from souk.plans import estimates, reports, segments
from souk.sources.schemas import SCHEMAS

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_ltv_deciles_within_rank_error(spark, data_dir, folder):
    store = Store.open(spark, os.path.join(data_dir, folder))
    values = sorted(r.lifetime_value for r in reports.customer_ltv(store).collect())
    n = len(values)
    for row in estimates.approx_ltv_quantiles(store).collect():
        positions = [i + 1 for i, v in enumerate(values) if v == row.lifetime_value]
        assert positions, row
        assert min(abs(i - row.probability * n) for i in positions) <= 0.01 * n, row


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_buyers_within_relative_error(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    exact = dict(duck(root).execute("""
        WITH oi AS (SELECT DISTINCT * FROM order_items), o AS (SELECT DISTINCT * FROM shop_orders)
        SELECT oi.seller_id, COUNT(DISTINCT o.customer_id) FROM oi JOIN o ON o.order_id = oi.order_id
        WHERE oi.seller_id IS NOT NULL AND o.customer_id IS NOT NULL GROUP BY 1""").fetchall())
    got = {r.seller_id: r.buyers for r in
           estimates.approx_distinct_buyers_per_seller(Store.open(spark, root)).collect()}
    assert set(got) == set(exact)
    for seller, count in exact.items():
        assert abs(got[seller] - count) <= max(1, 0.05 * count), (seller, got[seller], count)


def test_sketches_of_very_many_sellers_are_not_held_at_full_size(spark):
    plan = estimates.approx_distinct_buyers_per_seller(golden_store(spark))._jdf.queryExecution().executedPlan().toString()
    # This aggregation turns to sorting by seller once a task has many; a plain one holds a full sketch for each.
    assert "ObjectHashAggregate" in plan


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_bounds(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    units = dict(duck(root).execute("""
        SELECT product_id, SUM(quantity) FROM (SELECT DISTINCT * FROM order_items)
        WHERE quantity > 0 AND product_id IS NOT NULL GROUP BY 1""").fetchall())
    total = sum(units.values())
    got = {r.product_id: r.est_units for r in
           estimates.approx_top_products(Store.open(spark, root)).collect()}
    for product, u in units.items():
        if u >= 0.01 * total:
            assert product in got
        if u < 0.009 * total:
            assert product not in got
    for product, est in got.items():
        assert abs(est - units[product]) <= 0.001 * total


@pytest.mark.parametrize("folder", FOLDERS)
def test_stratified_sample(spark, data_dir, folder):
    store = Store.open(spark, os.path.join(data_dir, folder))
    sample = estimates.sample_orders_by_status(store, fraction=0.05, seed=7)
    again = estimates.sample_orders_by_status(store, fraction=0.05, seed=7)
    rows = sample.collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, again.collect()), key=repr)
    assert sample.exceptAll(store.rows("shop_orders")).count() == 0
    assert sample.distinct().count() == len(rows)
    strata = store.rows("shop_orders").selectExpr("lower(trim(order_status)) AS s") \
        .groupBy("s").count().collect()
    kept = {}
    for r in rows:
        key = r.order_status.strip().lower() if r.order_status is not None else None
        kept[key] = kept.get(key, 0) + 1
    for stratum in strata:
        m, k = stratum["count"], kept.get(stratum.s, 0)
        assert abs(k - 0.05 * m) <= 3 * math.sqrt(m * 0.05 * 0.95) + 1, (stratum.s, k, m)


def test_segments_cover_every_customer_once(spark, data_dir):
    store = Store.open(spark, os.path.join(data_dir, "sf0.01"))
    got = segments.customer_segments_kmeans(store, k=4)
    ids = store.raw("customers").select("customer_id").distinct().count()
    assert got.count() == ids == got.select("customer_id").distinct().count()
    assert {r.segment for r in got.select("segment").distinct().collect()} <= {0, 1, 2, 3}
    means = got.groupBy("segment").avg("monetary").orderBy("segment").collect()
    assert [r[1] for r in means] == sorted(r[1] for r in means)


def test_segments_take_customers_who_were_paid_back_more_than_they_spent(spark):
    store = golden_store(spark)
    refund = (6, 6, dt.datetime(2024, 9, 1), "delivered", "cod", D("-856.31"))
    orders = store.raw("shop_orders").union(spark.createDataFrame([refund], SCHEMAS["shop_orders"]))
    got = {r.customer_id: r for r in segments.customer_segments_kmeans(store.with_table("shop_orders", orders), k=2).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6]
    assert got[6].monetary == D("-856.31") and {r.segment for r in got.values()} == {0, 1}
