"""Distinct buyers of any period from small daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.sources.store import Store


def write_daily_buyers(store: Store, path: str, size_log2: int = 14) -> DataFrame:
    """Write ``day`` and ``sketch``, a theta sketch of the day's buyers, and read them back.

    A sketch keeps at most ``2^size_log2`` hashed ids however many buyers a day has.
    """
    orders = store.raw("shop_orders").where("order_date IS NOT NULL AND customer_id IS NOT NULL")
    orders.groupBy(F.to_date("order_date").alias("day")).agg(
        F.theta_sketch_agg("customer_id", size_log2).alias("sketch")).write.parquet(path)
    return store.spark.read.parquet(path)


def buyers_by_month(daily: DataFrame, size_log2: int = 14) -> DataFrame:
    """Estimated distinct ``buyers`` per month, ``buyers_to_date`` since the first day, and
    ``returning_buyers``, who bought in the calendar month before too.

    Sketches are merged, never orders: those of a month's days, then at most one a month.
    """
    months = daily.groupBy(F.trunc("day", "month").alias("first")).agg(
        F.theta_union_agg("sketch", size_log2).alias("sketch"))
    by_month = Window.orderBy("first")
    before = F.when(F.lag("first").over(by_month) == F.add_months("first", -1), F.lag("sketch").over(by_month))
    return months.withColumn("to_date", F.theta_union_agg("sketch", size_log2).over(by_month)).withColumn(
        "before", before).select(
        F.date_format("first", "yyyy-MM").alias("month"), F.theta_sketch_estimate("sketch").alias("buyers"),
        F.theta_sketch_estimate("to_date").alias("buyers_to_date"), F.coalesce(
            F.theta_sketch_estimate(F.theta_intersection("sketch", "before")), F.lit(0).cast("long")).alias("returning_buyers"))


def buyer_sketches_by_day(store: Store, path: str) -> DataFrame:
    """Write the daily summaries to ``path`` and answer from them."""
    return buyers_by_month(write_daily_buyers(store, path))
