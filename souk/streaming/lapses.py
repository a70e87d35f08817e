"""Customers who stop ordering, reported as soon as they have been silent too long.

The state of a customer is its order days. The stream's own clock is the latest order
day of all customers; when it moves on, those who never ordered again are reported.
Late orders are never dropped: they move or withdraw what was reported before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.sources.attempts import write_attempt
from souk.streaming.jobs import batch_tag, batch_updates, batch_writer, latest_per_key, newest_per_key, read_arrivals, run


def lapses(customers: DataFrame, silence: int, clock: int) -> DataFrame:
    """The ``day`` that each lapse follows, with the next order day, if any, as ``returned``.

    ``customers`` has the sorted ``days`` of every customer.
    """
    pairs = customers.withColumn("later", F.slice("days", 2, F.size("days"))).select(
        "customer_id", F.inline(F.arrays_zip("days", "later")).alias("day", "returned"))
    return pairs.where(F.coalesce(F.col("returned") - F.col("day") > silence, F.col("day") + silence <= clock))


def lapsed_customers(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, days: int = 180) -> DataFrame:
    """Order days after which a customer did not order for ``days`` days, the last of them included.

    Every status counts. Each micro-batch writes what it changes: a new lapse, the return of the
    customer, or a lapse withdrawn because a late order fell into it. The result holds the
    lapses that stand, and does not depend on the order of arrival.
    """
    order_days = read_arrivals(spark, source_dir, "shop_orders").where(
        "customer_id IS NOT NULL AND order_date IS NOT NULL").groupBy("customer_id").agg(
        F.sort_array(F.collect_set(F.unix_date(F.to_date("order_date")))).alias("days"))
    days_dir, write_changes = f"{out_dir.rstrip('/')}/days", batch_writer(out_dir)

    def follow(batch: DataFrame, batch_id: int) -> None:
        folder = write_attempt(batch.select("*", F.element_at("days", -1).alias("last"), F.lit(batch_id).cast("long").alias("batch_id")),
                               days_dir, batch_tag(batch_id))
        ordered = spark.read.parquet(folder)
        # A replayed batch starts from what the batches before it had written.
        seen = batch_updates(spark, days_dir).where(F.col("batch_id") <= batch_id).select("customer_id", "last", "batch_id")
        clock, before = seen.agg(F.max("last"), F.max(F.when(F.col("batch_id") < batch_id, F.col("last")))).first()
        if clock is None:
            return
        now = lapses(ordered, days, clock).withColumn("withdrawn", F.lit(False))
        reported = batch_updates(spark, out_dir)
        if reported is not None:
            old = newest_per_key(reported.where(F.col("batch_id") < batch_id), ["customer_id", "day"]).where("NOT withdrawn").join(
                ordered.select("customer_id"), "customer_id", "left_semi")
            old = old.select("customer_id", "day", F.col("returned").alias("_returned"), F.lit(True).alias("_reported"))
            both = now.join(old, ["customer_id", "day"], "full")
            now = both.where("withdrawn IS NULL OR _reported IS NULL OR NOT returned <=> _returned").select(
                "customer_id", "day", "returned", F.coalesce("withdrawn", F.lit(True)).alias("withdrawn"))
        # Customers without an order in this batch whose time has run out since the last one.
        silent = seen.groupBy("customer_id").agg(F.max("last").alias("day"), F.max("batch_id").alias("batch_id")).where(
            (F.col("batch_id") < batch_id) & (F.col("day") + days <= clock) & (F.col("day") + days > before))
        write_changes(now.union(silent.select("customer_id", "day", F.lit(None).cast("int"), F.lit(False))), batch_id)

    run(spark, order_days.writeStream.outputMode("update").foreachBatch(follow), checkpoint_dir)
    last = F.date_from_unix_date("day")
    return latest_per_key(spark, out_dir, ["customer_id", "day"]).where("NOT withdrawn").select(
        "customer_id", last.alias("last_order_day"), F.date_add(last, days).alias("lapsed_on"),
        F.date_from_unix_date("returned").alias("returned_on"))
