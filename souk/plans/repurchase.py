"""How long customers take to buy again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.columns import status_is
from souk.sources.store import Store


def repurchase_survival(store: Store, as_of: str = "2026-07-01") -> DataFrame:
    """The share of waits for a next purchase that last longer than each number of days.

    Every day on which a customer bought starts a wait, until its next such day or, still
    open, until ``as_of``. Open waits count as at risk for as long as they have lasted
    (the product-limit estimate). One row per number of ``days`` at which a wait ended.
    """
    end = F.lit(as_of).cast("date")
    days = store.raw("shop_orders").where(status_is("order_status", "delivered")).select(
        "customer_id", F.to_date("order_date").alias("day")).where(
        F.col("customer_id").isNotNull() & (F.col("day") <= end)).distinct()
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    waits = days.select("day", following.alias("next")).groupBy(
        F.datediff(F.coalesce("next", end), "day").alias("days")).agg(
        F.count("*").alias("waits"), F.count("next").alias("repurchases"))
    # One row per length in days from here on.
    longest_first = Window.orderBy(F.desc("days"))
    shortest_first = Window.orderBy("days")
    table = waits.withColumn("at_risk", F.sum("waits").over(longest_first)).where("repurchases > 0")
    left = (F.col("at_risk") - F.col("repurchases")) / F.col("at_risk")
    # Logarithms of the shares are added; nobody is left once a share is 0.
    logs = F.sum(F.when(left > 0, F.log(left)).otherwise(0.0)).over(shortest_first)
    return table.select("days", "at_risk", "repurchases", F.when(
        F.min(left).over(shortest_first) > 0, F.exp(logs)).otherwise(0.0).alias("survival"))
