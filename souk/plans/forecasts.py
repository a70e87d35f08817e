"""Forecasts from what has been bought so far.

Purchases are taken as a process with a rate of its own for every customer or
product. Rates vary by a gamma distribution that is fitted by its moments over all
of them, so one with little history is drawn towards the others. Older purchases
count less, by half every ``half_life`` days, and so follow a growing store.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions.columns import status_is
from souk.session import stored
from souk.sources.store import Store


def _weight(day: Column, start: Column, half_life: int) -> Column:
    return F.pow(F.lit(0.5), F.datediff(start, day) / half_life)


def daily_rates(history: DataFrame, keys: int, days: int, half_life: int) -> Column:
    """The expected count per day from a key's discounted ``count``, null for a key without history.

    ``history`` has a row per key with ``count``, and ``squares``, the sum of the squared parts
    of it; ``keys`` is the number of all keys, with or without history, over ``days``.
    """
    exposure = half_life / math.log(2) * (1 - 0.5 ** (days / half_life))
    total = history.agg(F.sum("count"), F.sum(F.col("count") ** 2), F.sum("squares")).first()
    if not total[0] or exposure <= 0:
        return F.lit(0.0)
    mean = total[0] / (keys * exposure)
    # How far counts spread over keys beyond chance gives the prior's weight.
    beyond = total[1] - keys * (mean * exposure) ** 2 - total[2]
    shape = min(max(keys * (mean * exposure) ** 2 / max(beyond, 1e-9), 1e-3), 1e6)
    return (shape + F.coalesce("count", F.lit(0.0))) / (shape / mean + exposure)


def spending_forecast(store: Store, start: str | dt.date, months: int = 6, half_life: int = 180,
                      prior_orders: float = 3.0) -> DataFrame:
    """``customer_id`` and ``value``: what each customer will spend on delivered orders in ``months`` from ``start``.

    Learned from orders before ``start`` only: the customer's expected number of orders
    times its mean order value, which counts as if ``prior_orders`` average ones had come
    before. Customers without orders get what such customers spend on average.
    """
    day = F.lit(str(start)).cast("date")
    orders = store.rows("shop_orders").where(
        status_is("order_status", "delivered") & (F.col("order_date") < day.cast("timestamp_ntz")))
    weight = _weight(F.col("order_date"), day, half_life)
    value = F.coalesce("total_amount", F.lit(0)).cast("double")
    history = stored(orders.where("customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.sum(weight).alias("count"), F.sum(weight * weight).alias("squares"), F.sum(weight * value).alias("value"),
        F.min("order_date").alias("first")), "customer-history")
    customers = store.raw("customers").select("customer_id").distinct()
    whole = history.agg(F.sum("value") / F.sum("count"), F.datediff(day, F.min("first")),
                        F.datediff(F.add_months(day, months), day)).first()
    mean, days, ahead = whole[0] or 0.0, whole[1] or 0, whole[2] or 0
    per_order = (prior_orders * mean + F.coalesce("value", F.lit(0.0))) / (prior_orders + F.coalesce("count", F.lit(0.0)))
    rate = daily_rates(history, max(1, customers.count()), days, half_life)
    return customers.join(history, "customer_id", "left").select(
        "customer_id", F.greatest(rate * ahead * per_order, F.lit(0.0)).alias("value"))


def customer_value_forecast(store: Store, start: str = "2026-07-01", backtest_start: str = "2026-01-01") -> DataFrame:
    """Per customer, the spending expected in the six months from ``start``, and the same forecast
    made at ``backtest_start``, to hold against what was spent since."""
    return spending_forecast(store, start).withColumnRenamed("value", "forecast_value").join(
        spending_forecast(store, backtest_start).withColumnRenamed("value", "backtest_value"), "customer_id")


def demand_forecast(store: Store, start: str = "2026-07-01", half_life: int = 120) -> DataFrame:
    """Units of every product expected to be sold in the month from ``start``.

    Learned from lines of orders before ``start`` that were not cancelled. ``last_month`` has
    the units of the month before, and ``missing_units`` what the present stock falls short by.
    """
    day = F.lit(start).cast("date")
    orders = store.rows("shop_orders").where(F.col("order_date") < day.cast("timestamp_ntz")).groupBy("order_id").agg(
        F.max(F.struct("order_date", "order_status")).alias("newest")).where(
        ~F.coalesce(status_is("newest.order_status", "cancelled"), F.lit(False))).select(
        "order_id", F.col("newest.order_date").alias("order_date"))
    lines = store.rows("order_items", ["order_id", "product_id", "quantity"], by="order_id").where(
        "product_id IS NOT NULL AND quantity > 0").join(orders, "order_id")
    units = _weight(F.col("order_date"), day, half_life) * F.col("quantity")
    recent = F.when(F.col("order_date") >= F.add_months(day, -1).cast("timestamp_ntz"), F.col("quantity"))
    history = stored(lines.groupBy("product_id").agg(
        F.sum(units).alias("count"), F.sum(units * units).alias("squares"), F.sum(recent).alias("last_month"),
        F.min("order_date").alias("first")), "product-history")
    products = store.rows("products", ["product_id", "stock_quantity"])
    span = history.agg(F.datediff(day, F.min("first")), F.datediff(F.add_months(day, 1), day)).first()
    rate = daily_rates(history, max(1, products.count()), span[0] or 0, half_life)
    expected = products.join(history, "product_id", "left").select(
        "product_id", (rate * (span[1] or 0)).alias("expected_units"),
        F.coalesce("last_month", F.lit(0)).cast("long").alias("last_month"), "stock_quantity")
    return expected.withColumn("missing_units", F.greatest(F.lit(0.0), F.col("expected_units") - F.greatest(
        F.coalesce("stock_quantity", F.lit(0)), F.lit(0))))
