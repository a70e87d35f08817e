"""Merged accounts, forecasts, repurchases, payouts and buyer summaries on small made-up stores and on the sample tables."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from golden import golden_store
from pyspark.sql import functions as F

from souk.plans.accounts import merge_duplicate_customers
from souk.plans.buyer_sketches import buyer_sketches_by_day
from souk.plans.forecasts import customer_value_forecast, demand_forecast
from souk.plans.repurchase import repurchase_survival
from souk.plans.settlement import settle_seller_accounts
from souk.sources.schemas import SCHEMAS
from souk.sources.store import Store

DAY = dt.date(2024, 1, 1)


@pytest.fixture(scope="module")
def store(spark, data_dir):
    return Store.open(spark, os.path.join(data_dir, "sf0.1"))


def customer(i, email):
    return i, f"N{i}", email, None, None, DAY


def order(i, who, day, status="delivered", total="10.00"):
    return i, who, dt.datetime.fromisoformat(day), status, "card", D(total)


def frames(spark, **rows):
    return Store.from_frames(spark, {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SCHEMAS.items()})


def test_accounts_merge_through_chains(spark, scratch_dir):
    store = frames(
        spark,
        customers=[customer(5, " Ann@x.test"), customer(3, "ann@X.test "), customer(3, "an2@x.test"), customer(9, "AN2@x.test"),
                   customer(9, "AN2@x.test"), customer(1, " "), customer(2, ""), customer(4, None), customer(6, None)],
        shop_orders=[order(1, 9, "2024-01-01"), order(1, 9, "2024-01-01"), order(2, 5, "2024-01-02"), order(3, None, "2024-01-02"),
                     order(4, 77, "2024-01-02"), order(5, 1, "2024-01-02")],
        reviews=[(1, 1, 9, 5, None, DAY), (2, 1, None, 5, None, DAY)])
    got = {tuple(row) for row in merge_duplicate_customers(store, scratch_dir).collect()}
    assert got == {(3, 3, 3, 0, 0), (5, 3, 3, 1, 0), (9, 3, 3, 1, 1), (1, 1, 1, 1, 0), (2, 2, 1, 0, 0), (4, 4, 1, 0, 0), (6, 6, 1, 0, 0)}
    written = Store.open(spark, scratch_dir)
    assert sorted((row.order_id, row.customer_id) for row in written.raw("shop_orders").collect()) == [
        (1, 3), (2, 3), (3, None), (4, 77), (5, 1)]
    assert sorted(row.review_id for row in written.raw("reviews").where("customer_id = 3").collect()) == [1]
    assert sorted((row.customer_id, row.email) for row in written.raw("customers").where("customer_id > 2").collect()
                  if row.email) == [(3, "an2@x.test"), (3, "ann@X.test ")]


def test_value_forecast_beats_repeating_the_last_half_year(store):
    orders = store.rows("shop_orders").where("lower(trim(order_status)) = 'delivered'")

    def spent(start, end, name):
        return orders.where(f"order_date >= '{start}' AND order_date < '{end}'").groupBy("customer_id").agg(
            F.sum("total_amount").cast("double").alias(name))

    found = customer_value_forecast(store).join(spent("2025-07-01", "2026-01-01", "last"), "customer_id", "left").join(
        spent("2026-01-01", "2026-07-01", "real"), "customer_id", "left").fillna(0.0)
    row = found.selectExpr(
        "count(*) n", "min(forecast_value) least", "sum(pow(backtest_value - real, 2)) error", "sum(pow(last - real, 2)) plain",
        "sum(backtest_value) / sum(real) level", "count(DISTINCT customer_id) ids").first()
    assert row.n == row.ids == store.raw("customers").select("customer_id").distinct().count()
    assert row.least > 0 and row.error < 0.7 * row.plain and 0.7 < row.level < 1.3


def test_demand_forecast_beats_repeating_the_last_month(store):
    sold = store.rows("order_items").join(store.rows("shop_orders").where(
        "order_date >= '2026-06-01' AND order_date < '2026-07-01' AND lower(trim(order_status)) != 'cancelled'"), "order_id").groupBy(
        "product_id").agg(F.sum("quantity").alias("real"))
    row = demand_forecast(store, "2026-06-01").join(sold, "product_id", "left").fillna(0, ["real"]).selectExpr(
        "sum(pow(expected_units - real, 2)) error", "sum(pow(last_month - real, 2)) plain",
        "sum(expected_units) / sum(real) level").first()
    assert row.error < 0.9 * row.plain and 0.7 < row.level < 1.3


def test_forecasts_without_history(spark):
    store = frames(spark, customers=[customer(1, None)], products=[(1, 1, 1, "P", D("1.00"), 3, DAY)])
    assert [tuple(row) for row in customer_value_forecast(store).collect()] == [(1, 0.0, 0.0)]
    assert [tuple(row) for row in demand_forecast(store).collect()] == [(1, 0.0, 0, 3, 0.0)]


def test_survival_worked_out(spark):
    """Waits of 10, 10 and 20 days that ended, and open ones of 10, 15 and 30 days."""
    store = frames(spark, shop_orders=[
        order(1, 1, "2026-05-22"), order(2, 1, "2026-06-01 08:00"), order(3, 1, "2026-06-01 09:00"), order(4, 2, "2026-06-01"),
        order(5, 2, "2026-06-11"), order(6, 2, "2026-07-01"), order(7, 3, "2026-06-16"), order(8, 4, "2026-06-21"),
        order(9, 4, "2026-06-25", "placed"), order(10, None, "2026-06-25"), order(11, 4, "2026-07-02")])
    got = [tuple(row) for row in repurchase_survival(store).orderBy("days").collect()]
    # Customer 2's last purchase is on the closing day: an open wait of no length.
    assert [row[:3] for row in got] == [(10, 6, 2), (20, 2, 1)]
    assert [row[3] for row in got] == pytest.approx([4 / 6, 4 / 6 / 2])


def test_debts_are_carried_forward(spark, scratch_dir):
    """One seller: sells for 100, is refunded 150, then sells for 20 and for 80."""
    store = frames(
        spark, shop_orders=[order(1, 1, "2024-01-05"), order(1, 1, "2024-02-05"), order(2, 1, "2024-03-05"), order(3, 1, "2024-05-05")],
        order_items=[(1, 1, 1, 7, 1, D("100.00"), D("100.00")), (2, 2, 1, 7, 1, D("20.00"), D("20.00")),
                     (3, 3, 1, 7, 1, D("80.00"), D("80.00")), (4, 9, 1, 7, 1, D("1.00"), D("1.00"))],
        commissions=[(1, 1, 7, D("0.12"), D("12.00")), (2, 1, 7, D("0.12"), D("3.00")), (3, 2, 7, D("0.12"), None)],
        item_returns=[(1, 1, None, dt.date(2024, 2, 9), D("150.00")), (2, 3, None, None, D("5.00"))])
    got = [tuple(map(str, row)) for row in settle_seller_accounts(store, f"{scratch_dir}/payouts").orderBy("month").collect()]
    assert got == [("7", "2024-01", "85.00", "85.00", "0.00"), ("7", "2024-02", "-150.00", "0.00", "150.00"),
                   ("7", "2024-03", "20.00", "0.00", "130.00"), ("7", "2024-05", "75.00", "0.00", "55.00")]


def test_buyer_estimates_are_close(store, scratch_dir):
    got = {row.month: row for row in buyer_sketches_by_day(store, f"{scratch_dir}/days").collect()}
    buyers = {}
    for row in store.raw("shop_orders").where("order_date IS NOT NULL AND customer_id IS NOT NULL").selectExpr(
            "date_format(order_date, 'yyyy-MM') m", "customer_id").distinct().collect():
        buyers.setdefault(row.m, set()).add(row.customer_id)
    assert got.keys() == buyers.keys()
    so_far, before = set(), set()
    for month in sorted(buyers):
        now = buyers[month]
        so_far |= now
        assert abs(got[month].buyers - len(now)) <= max(1, 0.05 * len(now))
        assert abs(got[month].buyers_to_date - len(so_far)) <= max(1, 0.05 * len(so_far))
        assert abs(got[month].returning_buyers - len(now & before)) <= max(1, 0.05 * len(now | before))
        before = now


def test_buyers_after_a_month_without_any(spark, scratch_dir):
    store = frames(spark, shop_orders=[order(1, 1, "2024-01-05"), order(2, 1, "2024-03-05"), order(3, 1, "2024-04-05")])
    got = [tuple(row) for row in buyer_sketches_by_day(store, f"{scratch_dir}/days").orderBy("month").collect()]
    assert got == [("2024-01", 1, 1, 0), ("2024-03", 1, 1, 0), ("2024-04", 1, 1, 1)]


def test_hand_made_store_has_no_shared_emails(spark, scratch_dir):
    got = merge_duplicate_customers(golden_store(spark), scratch_dir).collect()
    assert len(got) == 6 and all(row.person_id == row.customer_id and row.accounts == 1 for row in got)
