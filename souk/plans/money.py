"""Money derivations and reconciliations, in exact decimals.

A line total is unit price times quantity; an order total is the sum of its
line totals; the platform's commission is its rate applied to each line
total, rounded half away from zero to cents, whatever the order status. The
reconciliations compare stored figures with those rules.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.functions.columns import dec, folded, money_zero, month_label
from souk.operators.skew import skew_safe_lookup
from souk.plans.insights import order_first_dates
from souk.plans.reports import DEC22
from souk.sources.schemas import COMMISSION_RATE
from souk.sources.store import Store

RATE = Decimal(COMMISSION_RATE)


def commission_on(line_total, rate: Decimal | str = RATE):
    """``line_total * rate`` rounded to cents, halves away from zero."""
    return F.round(line_total * dec(rate, 5, 2), 2).cast(T.DecimalType(10, 2))


def price_order_lines(store: Store) -> DataFrame:
    """Price lines from the catalogue: the product's seller and current price,
    and ``line_total = unit_price * quantity``.

    Lines whose product has no row drop out; stored prices, totals and
    sellers of the lines are ignored. Every line needs its own product row,
    so the join cannot be aggregated first; instead the few best-selling
    products are broadcast and their lines salted across tasks, and the rest
    meet their products in a shuffle join.
    """
    lines = store.rows("order_items", ["order_item_id", "order_id", "product_id", "quantity"])
    products = store.rows("products", ["product_id", "seller_id", "price"])
    priced = skew_safe_lookup(lines, products, "product_id", ["seller_id", "price"],
                              spread=["order_item_id"],
                              weights_from=store.raw("order_items").select("product_id"))
    return priced.select(
        "order_item_id", "order_id", "product_id",
        "seller_id",
        F.col("price").alias("unit_price"),
        "quantity",
        (F.col("price") * F.col("quantity")).cast(T.DecimalType(12, 2)).alias("line_total"),
    ).select("order_item_id", "order_id", "product_id", "seller_id", "quantity", "unit_price",
             "line_total")


def order_totals(lines: DataFrame) -> DataFrame:
    """Per order id of the given lines: line count and the sum of line totals."""
    return lines.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("line_total").cast(DEC22).alias("total_amount"))


def store_order_totals(store: Store) -> DataFrame:
    """Order totals derived from the store's distinct lines."""
    return order_totals(
        store.rows("order_items", ["order_item_id", "order_id", "line_total"], by="order_id"))


def compute_commissions(lines: DataFrame, rate: Decimal | str = RATE) -> DataFrame:
    """One commission per line; its id is the line's id."""
    return lines.select(
        F.col("order_item_id").alias("commission_id"),
        "order_item_id",
        "seller_id",
        dec(rate, 5, 2).alias("commission_rate"),
        commission_on(F.col("line_total"), rate).alias("commission_amount"),
    )


def store_commissions(store: Store, rate: Decimal | str = RATE) -> DataFrame:
    """The commission of every distinct line of the store."""
    return compute_commissions(
        store.rows("order_items", ["order_item_id", "seller_id", "line_total"]), rate)


def reconcile_order_totals(store: Store) -> DataFrame:
    """Orders whose stored total is missing or differs from the sum of their lines."""
    sums = store.rows("order_items", ["order_item_id", "order_id", "line_total"],
                      by="order_id").where(
        F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.coalesce(F.sum("line_total"), money_zero()).alias("_sum"),
        F.count(F.lit(1)).alias("_lines"))
    stored = store.raw("shop_orders").select(
        "order_id", F.col("total_amount").alias("stored_total")).distinct()
    line_sum = F.coalesce(F.col("_sum"), money_zero()).cast(DEC22)
    joined = stored.join(sums, "order_id", "left").select(
        "order_id", "stored_total", line_sum.alias("line_sum"),
        F.coalesce(F.col("_lines"), F.lit(0)).cast(T.LongType()).alias("lines"))
    return joined.where(
        F.col("stored_total").isNull() | (F.col("stored_total") != F.col("line_sum"))).select(
        "order_id", "stored_total", "line_sum", "lines",
        (F.col("stored_total") - F.col("line_sum")).cast(T.DecimalType(23, 2)).alias("difference"))


def reconcile_commissions(store: Store, rate: Decimal | str = RATE) -> DataFrame:
    """Lines charged no commission, several, or an amount other than the rule's."""
    charges = store.rows(
        "commissions", ["commission_id", "order_item_id", "commission_amount"],
        by="order_item_id") \
        .groupBy("order_item_id").agg(
        F.count(F.lit(1)).alias("commission_rows"),
        F.sum("commission_amount").alias("charged"))
    lines = store.rows("order_items", ["order_item_id", "seller_id", "line_total"]).where(
        F.col("line_total").isNotNull())
    checked = lines.join(charges, "order_item_id", "left").select(
        "order_item_id", "seller_id",
        commission_on(F.col("line_total"), rate).alias("expected"),
        F.col("charged").cast(T.DecimalType(20, 2)).alias("charged"),
        F.coalesce(F.col("commission_rows"), F.lit(0)).cast(T.LongType()).alias("commission_rows"))
    return checked.where(
        (F.col("commission_rows") != 1) | F.col("charged").isNull()
        | (F.col("charged") != F.col("expected")))


def seller_commission_statement(store: Store) -> DataFrame:
    """Per seller and order month: lines, gross revenue, commission and net payout."""
    charged = store.rows(
        "commissions", ["commission_id", "order_item_id", "commission_amount"],
        by="order_item_id") \
        .groupBy("order_item_id").agg(F.sum("commission_amount").alias("_charged"))
    months = order_first_dates(store).select("order_id", month_label("order_date").alias("month"))
    lines = store.rows("order_items", ["order_item_id", "order_id", "seller_id", "line_total"])
    per_seller = (
        lines.join(charged, "order_item_id", "left")
        .join(months, "order_id")
        .groupBy("seller_id", "month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum("line_total"), money_zero()).cast(DEC22).alias("gross_revenue"),
            F.coalesce(F.sum("_charged"), money_zero(20)).cast(T.DecimalType(20, 2))
            .alias("commission"),
        )
    )
    return per_seller.select(
        "seller_id", "month", F.col("lines").cast(T.LongType()).alias("lines"),
        "gross_revenue", "commission",
        (F.col("gross_revenue") - F.col("commission")).cast(T.DecimalType(23, 2))
        .alias("net_revenue"))


def refund_audit(store: Store) -> DataFrame:
    """Lines whose refunds add up to more than the line's total."""
    refunds = store.rows(
        "item_returns", ["return_id", "order_item_id", "refund_amount"], by="order_item_id") \
        .groupBy("order_item_id").agg(
        F.count(F.lit(1)).alias("return_rows"),
        F.sum("refund_amount").cast(T.DecimalType(20, 2)).alias("total_refund"))
    lines = store.rows("order_items", ["order_item_id", "line_total"]).where(
        F.col("line_total").isNotNull())
    return lines.join(refunds, "order_item_id").where(
        F.col("total_refund") > F.col("line_total")).select(
        "order_item_id", "line_total", "total_refund",
        F.col("return_rows").cast(T.LongType()).alias("return_rows"),
        (F.col("total_refund") - F.col("line_total")).cast(T.DecimalType(23, 2)).alias("excess"))


def order_facts(store: Store) -> DataFrame:
    """A wide fact table of order lines for dashboards.

    One row per distinct line and matching distinct order row (a line whose
    order has no row keeps null order columns), with the product's category,
    the line's commission and its returns. Per-line figures are aggregated
    by line id, where the lines are already partitioned, before joining.
    """
    lines = store.rows("order_items", ["order_item_id", "order_id", "product_id", "seller_id",
                                       "quantity", "line_total"])
    charged = store.rows(
        "commissions", ["commission_id", "order_item_id", "commission_amount"],
        by="order_item_id") \
        .groupBy("order_item_id").agg(
        F.sum("commission_amount").cast(T.DecimalType(20, 2)).alias("commission_amount"))
    returned = store.rows(
        "item_returns", ["return_id", "order_item_id", "refund_amount"], by="order_item_id") \
        .groupBy("order_item_id").agg(
        F.count(F.lit(1)).alias("_returns"),
        F.sum("refund_amount").cast(T.DecimalType(20, 2)).alias("refund_amount"))
    categories = store.raw("products").where(F.col("product_id").isNotNull()).groupBy(
        "product_id").agg(F.min("category_id").alias("category_id"))
    lines = skew_safe_lookup(lines, categories, "product_id", ["category_id"],
                             spread=["order_item_id"], how="left",
                             weights_from=store.raw("order_items").select("product_id"))
    orders = store.rows("shop_orders").select(
        "order_id", "customer_id", "order_date", folded("order_status").alias("order_status"))
    return (
        lines.join(charged, "order_item_id", "left")
        .join(returned, "order_item_id", "left")
        .join(orders, "order_id", "left")
        .select(
            "order_item_id", "order_id", "product_id", "seller_id", "quantity", "line_total",
            "customer_id", "order_date", "order_status", "category_id", "commission_amount",
            F.coalesce(F.col("_returns"), F.lit(0)).cast(T.LongType()).alias("return_rows"),
            "refund_amount",
        )
    )


def write_order_facts(store: Store, path: str) -> DataFrame:
    """Write the order fact table as Parquet at ``path`` and return it read back.

    Files are partitioned by order month so dashboards that filter on a
    period read only those folders.
    """
    facts = order_facts(store).withColumn("order_month", month_label("order_date"))
    facts.write.mode("error").partitionBy("order_month").parquet(path)
    spark = store.spark
    return spark.read.parquet(path).drop("order_month")
