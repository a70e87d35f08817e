"""Monthly payouts to sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.columns import money_zero, month_label
from souk.sources.store import Store

MONEY = "decimal(23,2)"


def seller_bookings(store: Store) -> DataFrame:
    """``seller_id``, ``month`` and ``net`` bookings: line totals less commission and refunds.

    A line and its commission are booked in the month of the order, refunds in the month of
    the return. Returns and commissions are summed per line before they meet the lines.
    """
    orders = store.raw("shop_orders").where("order_date IS NOT NULL").groupBy("order_id").agg(
        month_label(F.min("order_date")).alias("month"))
    lines = store.rows("order_items", ["order_item_id", "order_id", "seller_id", "line_total"], by="order_id").where(
        "seller_id IS NOT NULL").join(orders, "order_id")
    fees = store.rows("commissions", ["order_item_id", "commission_amount"], by="order_item_id").groupBy(
        "order_item_id").agg(F.sum("commission_amount").alias("fee"))
    refunds = store.rows("item_returns", ["order_item_id", "return_date", "refund_amount"], by="order_item_id").groupBy(
        "order_item_id", month_label("return_date").alias("returned")).agg(F.sum("refund_amount").alias("refund"))
    sold = lines.join(fees, "order_item_id", "left").select("seller_id", "month", (
        F.coalesce("line_total", money_zero()) - F.coalesce("fee", money_zero())).cast(MONEY).alias("net"))
    returned = lines.join(refunds, "order_item_id").select("seller_id", F.coalesce("returned", "month").alias("month"), (
        -F.coalesce("refund", money_zero())).cast(MONEY).alias("net"))
    return sold.union(returned).groupBy("seller_id", "month").agg(F.sum("net").cast(MONEY).alias("net"))


def settle_seller_accounts(store: Store, path: str) -> DataFrame:
    """Write each seller's ``payout`` per month to ``path``, with the ``debt`` it carries forward.

    A month's balance is its net less the debt so far; a negative balance is the new debt.
    The debt is therefore how far the running sum of nets is below its highest value yet (0
    at first), which two window sums give without going month by month.
    """
    months = Window.partitionBy("seller_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    summed = seller_bookings(store).withColumn("sum", F.sum("net").over(months))
    debts = summed.withColumn("debt", F.greatest(F.max("sum").over(months), money_zero()) - F.col("sum"))
    before = F.lag("debt").over(Window.partitionBy("seller_id").orderBy("month"))
    debts.select("seller_id", "month", "net", (F.col("net") - F.coalesce(before, money_zero()) + F.col("debt")).cast(
        MONEY).alias("payout"), F.col("debt").cast(MONEY).alias("debt")).write.parquet(path)
    return store.spark.read.parquet(path)
