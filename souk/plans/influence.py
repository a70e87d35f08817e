"""Sellers scored by the buyers that they lead on to other sellers.

A customer who first buys from one seller and on a later day from another was led
there by the first. Influence flows back along these links, as in page ranking: a
seller passes its own on to those who led customers to it, in proportion.

Links are never written out pair by pair. A customer's sellers are summed by day
instead, so each step takes time in proportion to customers and their sellers.

Customers are dealt into blocks once and stay there. A step sends each seller's share once
to every block where it has customers, and gets one sum back from each.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.session import session_settings, stored
from souk.sources.store import Store


#: More blocks make smaller tasks, but more shares to send.
BLOCKS = 128
#: Rows that lie together by block alone may be joined on block and seller.
JOIN_WITHIN_BLOCKS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def first_days(store: Store) -> DataFrame:
    """``block``, ``customer_id``, ``seller_id`` and ``day``, the number of the day of their first order, whatever its status.

    Rows are partitioned by ``block``, which all rows of a customer share.
    """
    orders = store.raw("shop_orders").where("customer_id IS NOT NULL AND order_date IS NOT NULL").select(
        "order_id", "customer_id", F.unix_date(F.to_date("order_date")).alias("day"))
    orders = orders.repartition("order_id").groupBy("order_id", "customer_id").agg(F.min("day").alias("day"))
    lines = store.raw("order_items").where("seller_id IS NOT NULL AND order_id IS NOT NULL").select("order_id", "seller_id")
    bought = lines.repartition("order_id").distinct().join(orders, "order_id").select(
        F.pmod(F.xxhash64("customer_id"), F.lit(BLOCKS)).cast("int").alias("block"), "customer_id", "seller_id", "day")
    return bought.repartition(BLOCKS, "block").groupBy("block", "customer_id", "seller_id").agg(F.min("day").alias("day"))


def dealt_firsts(store: Store) -> DataFrame:
    """First days, each with the number of sellers that the customer bought from ``earlier``, kept on disk by block."""
    by_day = Window.partitionBy("block", "customer_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    return first_days(store).withColumn("earlier", F.count("*").over(by_day)).select(
        "block", "customer_id", "seller_id", (-F.col("day")).alias("back"), "earlier").sortWithinPartitions(
        "block", "customer_id", "back").persist(StorageLevel.DISK_ONLY)


def seller_influence_rank(store: Store, damping: float = 0.85, tolerance: float = 1e-12, max_steps: int = 200) -> DataFrame:
    """``seller_id``, ``new_customers`` (who had not bought from another seller before) and ``influence``.

    Influences sum to 1. Steps are repeated until they change the sum of all influences by
    less than ``tolerance``.
    """
    firsts = dealt_firsts(store)
    try:
        with session_settings(store.spark, JOIN_WITHIN_BLOCKS):
            return _solved(firsts, damping, tolerance, max_steps)
    finally:
        firsts.unpersist()


def gains(firsts: DataFrame, scores: DataFrame) -> DataFrame:
    """``seller_id`` and ``gain``, the influence passed back to the seller by those it led customers to."""
    backwards = Window.partitionBy("block", "customer_id").orderBy("back").rangeBetween(Window.unboundedPreceding, -1)
    shares = scores.select(
        F.explode("blocks").alias("block"), "seller_id",
        F.when(F.col("led") > 0, F.col("influence") / F.col("led")).otherwise(0.0).alias("share"))
    # Hashing the shares leaves the customers in their order, so they are not sorted again.
    passed = firsts.select("block", "customer_id", "seller_id", "back").join(
        shares.repartition(BLOCKS, "block").hint("shuffle_hash"), ["block", "seller_id"])
    return passed.withColumn("gain", F.sum("share").over(backwards)).groupBy("seller_id").agg(F.sum("gain").alias("gain"))


def _solved(firsts: DataFrame, damping: float, tolerance: float, max_steps: int) -> DataFrame:
    sellers = stored(firsts.groupBy("seller_id").agg(
        F.sum("earlier").alias("led"), F.count(F.when(F.col("earlier") == 0, 1)).alias("new_customers"),
        F.collect_set("block").alias("blocks")), "sellers")
    count = sellers.count()
    if not count:
        return sellers.select("seller_id", "new_customers", F.lit(0.0).alias("influence"))
    scores = sellers.withColumn("influence", F.lit(1.0 / count))
    for _ in range(max_steps):
        # Those to whom nobody was led share theirs with all.
        spread = scores.where("led = 0").agg(F.coalesce(F.sum("influence"), F.lit(0.0))).first()[0]
        base = (1 - damping + damping * spread) / count
        scores = stored(scores.drop("before").withColumnRenamed("influence", "before").join(gains(firsts, scores), "seller_id", "left").select(
            *sellers.columns, "before", (base + damping * F.coalesce("gain", F.lit(0.0))).alias("influence")), "influence")
        if scores.agg(F.sum(F.abs(F.col("influence") - F.col("before")))).first()[0] < tolerance:
            break
    return scores.select("seller_id", "new_customers", "influence")
