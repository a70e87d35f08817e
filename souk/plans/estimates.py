"""Estimates and samples for dashboards that do not need exact figures.

Each estimate is a single aggregation pass whose sketches merge map-side:
quantiles from Spark's quantile summaries, distinct counts from
HyperLogLog sketches. Samples are drawn by hashing each row with a seed, so the
same seed and input give the same sample however the data is partitioned.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.functions.columns import folded
from souk.plans.reports import DEC22, customer_ltv
from souk.sources.store import Store
from souk.session import checkpointed

# Resolution of the hash used to draw samples.
_SAMPLE_SCALE = 1 << 40


def approx_ltv_quantiles(store: Store, probabilities: tuple[float, ...] | None = None,
                         accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (deciles by default) of customer lifetime value.

    The rank error is at most ``1 / accuracy`` of the customer count.
    """
    probs = list(probabilities or [round(i / 10, 1) for i in range(1, 10)])
    ltv = customer_ltv(store)
    cuts = ltv.agg(F.percentile_approx("lifetime_value", probs, accuracy).alias("_q"))
    return cuts.select(F.posexplode("_q").alias("_i", "_v")).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1)
        .cast(T.DoubleType()).alias("probability"),
        F.col("_v").cast(DEC22).alias("lifetime_value"))


def approx_distinct_buyers_per_seller(store: Store, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct customers who bought from each seller (any status).

    Sketches per seller merge map-side, so a seller with a third of all lines
    costs no more than any other. A sketch grows with its seller's buyers up to
    a fixed size, so very many small sellers take little memory.
    """
    # A sketch of 2^k registers has a relative standard error of 1.04 / sqrt(2^k).
    size_log2 = min(21, max(4, math.ceil(2 * math.log2(1.04 / relative_sd))))
    lines = store.rows("order_items", ["order_item_id", "order_id", "seller_id"],
                       by="order_id").where(
        F.col("seller_id").isNotNull())
    buyers = store.rows("shop_orders").select("order_id", "customer_id").where(
        F.col("customer_id").isNotNull())
    joined = lines.join(buyers, "order_id")
    return joined.groupBy("seller_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", size_log2)).cast(T.LongType()).alias("buyers"))


def approx_top_products(store: Store, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Heavy-hitter products: every product with at least ``share`` of all units sold.

    Lines without a product count for no product. Units are summed per
    product with map-side partial aggregation, which is
    a single shuffle whose size is the number of products; the counts are
    exact, so every product at or above the share is returned and none below
    ``share - error``.
    """
    per_product = store.rows("order_items", ["order_item_id", "product_id", "quantity"]).where(
        (F.col("quantity") > 0) & F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum(F.col("quantity").cast(T.LongType())).alias("est_units"))
    per_product = checkpointed(per_product)
    total = per_product.agg(F.sum("est_units")).first()[0] or 0
    return per_product.where(F.col("est_units") >= F.lit(share * total)).select(
        "product_id", "est_units")


def sample_orders_by_status(store: Store, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A stratified sample of distinct orders: the same fraction of every status.

    Each distinct row is kept when a seeded hash of the whole row falls
    below ``fraction``, independently of the others, so every stratum
    (status trimmed and lower-cased, null its own) is sampled at the same
    rate and the draw does not depend on partitioning.
    """
    orders = store.rows("shop_orders")
    draw = F.pmod(F.xxhash64(F.lit(seed), folded("order_status"), *orders.columns),
                  F.lit(_SAMPLE_SCALE))
    return orders.where(draw < F.lit(int(fraction * _SAMPLE_SCALE)))
