"""The store's six business reports, plus the stages they share.

Each report is a function from a ``Store`` to a lazy DataFrame. Every table is
de-duplicated first (an exactly repeated row counts once), and aggregation is
pushed below joins wherever the result allows it, so that the large tables
are reduced, with map-side partial aggregation, before anything is joined.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.functions.columns import (
    folded,
    money_zero,
    month_label,
    ratio_half_up,
    status_is,
)
from souk.operators.ranking import percent_rank_of, value_ranks
from souk.operators.skew import weighted_lookup_join
from souk.sources.store import Store
from souk.session import checkpointed

DEC22 = T.DecimalType(22, 2)


# --------------------------------------------------------------------------
# Top sellers
# --------------------------------------------------------------------------

def top_sellers(store: Store, n: int = 10) -> DataFrame:
    """Sellers by revenue net of platform commission.

    Lines join sellers and commissions, both inner and with no status filter:
    a line without a commission drops out and one with two commission rows
    counts twice. Same-named sellers stay apart. Columns: business_name,
    orders_fulfilled, gross_revenue, commission_paid, net_seller_revenue.
    """
    lines = store.rows("order_items", ["order_item_id", "order_id", "seller_id", "line_total"])
    charges = store.rows(
        "commissions", ["commission_id", "order_item_id", "commission_amount"], by="order_item_id")
    per_seller = (
        lines.join(charges.drop("commission_id"), "order_item_id")
        .groupBy("seller_id")
        .agg(
            F.countDistinct("order_id").alias("orders_fulfilled"),
            F.sum("line_total").alias("gross_revenue"),
            F.sum("commission_amount").alias("commission_paid"),
        )
    )
    sellers = store.rows("sellers", ["seller_id", "business_name"])
    ranked = per_seller.join(sellers, "seller_id").select(
        "seller_id",
        "business_name",
        "orders_fulfilled",
        "gross_revenue",
        "commission_paid",
        (F.col("gross_revenue") - F.col("commission_paid")).alias("net_seller_revenue"),
    )
    return (
        ranked.orderBy(F.col("net_seller_revenue").desc_nulls_last(), "seller_id")
        .limit(n)
        .drop("seller_id")
    )


# --------------------------------------------------------------------------
# Category performance
# --------------------------------------------------------------------------

def _category_inputs(store: Store) -> DataFrame:
    """Per product of a known category: line, return and review aggregates.

    Columns: category_id, category_name, product_id, line_rows (distinct
    lines), return_rows, weighted_revenue (each line's total times its
    number of return rows, at least one), line_weight (the sum of those
    multipliers), revenue (plain sum), review_rows, rated, rating_sum.
    """
    lines = store.rows("order_items", ["order_item_id", "product_id", "line_total"])
    returns_per_line = (
        store.rows(
        "item_returns", ["return_id", "order_item_id"], by="order_item_id")
        .groupBy("order_item_id")
        .agg(F.count(F.lit(1)).alias("returns"))
    )
    line_level = lines.join(returns_per_line, "order_item_id", "left").select(
        "product_id",
        "line_total",
        F.coalesce("returns", F.lit(0)).alias("returns"),
        F.greatest(F.coalesce("returns", F.lit(0)), F.lit(1)).alias("k"),
    )
    per_product_lines = line_level.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.sum("returns").alias("return_rows"),
        F.sum(F.col("line_total") * F.col("k")).alias("weighted_revenue"),
        F.sum("k").alias("line_weight"),
        F.sum("line_total").alias("revenue"),
    )
    per_product_reviews = (
        store.rows("reviews", ["product_id", "rating"])
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("review_rows"),
            F.count("rating").alias("rated"),
            F.sum(F.col("rating").cast(T.LongType())).alias("rating_sum"),
        )
    )
    products = store.rows("products", ["product_id", "category_id"]).where(
        F.col("category_id").isNotNull())
    # The category list is fixed (a few dozen rows at most), so it is broadcast.
    categories = F.broadcast(store.rows("categories", ["category_id", "category_name"]))
    return (
        products.join(categories, "category_id")
        .join(per_product_lines, "product_id", "left")
        .join(per_product_reviews, "product_id", "left")
    )


def _category_report(per_product: DataFrame, revenue, rating_num, rating_den) -> DataFrame:
    per_category = per_product.groupBy("category_id", "category_name").agg(
        F.count(F.lit(1)).alias("num_products"),
        F.sum(revenue).alias("_revenue"),
        F.sum(rating_num).alias("_rating_num"),
        F.sum(rating_den).alias("_rating_den"),
        F.sum("return_rows").alias("_returns"),
        F.sum("line_rows").alias("_lines"),
    )
    out = per_category.select(
        "category_id",
        "category_name",
        F.col("num_products").cast(T.LongType()).alias("num_products"),
        F.col("_revenue").cast(DEC22).alias("category_revenue"),
        ratio_half_up(F.col("_rating_num"), F.col("_rating_den"))
        .cast(T.DecimalType(10, 2)).alias("avg_rating"),
        ratio_half_up(F.coalesce("_returns", F.lit(0)), F.col("_lines"), times=100)
        .cast(T.DecimalType(10, 2)).alias("return_rate_pct"),
    )
    return out.orderBy(F.col("category_revenue").desc_nulls_last(), "category_id").drop(
        "category_id")


def category_performance(store: Store) -> DataFrame:
    """Products, revenue, average rating and return rate per category, as
    the store's long-standing category report defines them.

    That definition left-joins lines, reviews and returns to products in one
    statement, so each line's total counts once per review of its product and
    once per return of the line, and each rating once per joined line row.
    Dashboards compare against those figures, so they are kept; the same
    numbers are produced here from per-product aggregates, without
    materialising the fan-out. ``category_performance_corrected`` gives the
    true figures.
    """
    p = _category_inputs(store)
    review_mult = F.greatest(F.coalesce("review_rows", F.lit(0)), F.lit(1))
    line_mult = F.greatest(F.coalesce("line_weight", F.lit(0)), F.lit(1))
    return _category_report(
        p,
        revenue=F.col("weighted_revenue") * review_mult,
        rating_num=F.col("rating_sum") * line_mult,
        rating_den=F.col("rated") * line_mult,
    )


def category_performance_corrected(store: Store) -> DataFrame:
    """The category report counting each line, review and return once."""
    p = _category_inputs(store)
    return _category_report(
        p, revenue=F.col("revenue"), rating_num=F.col("rating_sum"), rating_den=F.col("rated"))


# --------------------------------------------------------------------------
# Customer lifetime value
# --------------------------------------------------------------------------

def delivered_orders(store: Store, status: str = "delivered") -> DataFrame:
    """Distinct order rows whose status, trimmed and ignoring case, is ``status``."""
    return store.rows("shop_orders").where(status_is("order_status", status))


def customer_ltv(store: Store, status: str = "delivered") -> DataFrame:
    """Lifetime value of every customer: the total of its delivered orders.

    One row per distinct customer id; 0.00 when it has no such order.
    Columns: customer_id, lifetime_value.
    """
    value = (
        delivered_orders(store, status)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("total_amount").alias("_value"))
    )
    customers = store.raw("customers").select("customer_id").where(
        F.col("customer_id").isNotNull()).distinct()
    return customers.join(value, "customer_id", "left").select(
        "customer_id",
        F.coalesce(F.col("_value"), money_zero()).cast(DEC22).alias("lifetime_value"),
    )


def ltv_value_ranks(store: Store, status: str = "delivered") -> DataFrame:
    """Distinct lifetime values with their customer counts and ranks."""
    return value_ranks(customer_ltv(store, status), "lifetime_value")


def customer_ltv_percent_rank(store: Store, status: str = "delivered") -> DataFrame:
    """Exact percentile rank of every customer's lifetime value.

    ``pct_rank = (customers with a strictly lower value) / (n - 1)``, 0 when
    there is one customer; ties share it. Computed from the table of distinct
    values, so no task ever holds all customers, and the join back to the
    customers broadcasts the few values held by very many customers (such as
    zero) rather than sending all of their customers to one task.
    """
    ltv = checkpointed(customer_ltv(store, status))
    ranks = value_ranks(ltv, "lifetime_value").withColumn("pct_rank", percent_rank_of())
    ranks = checkpointed(ranks)
    joined = weighted_lookup_join(
        ltv, ranks, key="lifetime_value", weight="rows", total="total_rows",
        payload=["pct_rank"], spread=["customer_id"])
    return joined.select("customer_id", "lifetime_value", "pct_rank")


def _tier_labels(high: float, mid: float) -> tuple[str, str, str]:
    top = round((1 - Decimal(str(high))) * 100)
    bottom = round(Decimal(str(mid)) * 100)
    return f"High Value (top {top}%)", "Mid Value", f"Low Value (bottom {bottom}%)"


def _tiered_values(store: Store, high: float, mid: float, status: str) -> DataFrame:
    """Distinct lifetime values with their customer count and tier label."""
    high_label, mid_label, low_label = _tier_labels(high, mid)
    ranks = ltv_value_ranks(store, status)
    below = F.col("rows_below")
    gaps = F.col("total_rows") - 1
    single = F.col("total_rows") <= 1

    def at_least(threshold: float):
        # pct_rank >= threshold, i.e. below * q >= p * gaps for threshold = p / q,
        # tested on integers so no rounding can move a customer across a border.
        t = Fraction(Decimal(str(threshold)))
        zero_ok = F.lit(t <= 0)
        return F.when(single, zero_ok).otherwise(
            below * F.lit(t.denominator) >= F.lit(t.numerator) * gaps)

    tier = (F.when(at_least(high), F.lit(high_label))
            .when(at_least(mid), F.lit(mid_label))
            .otherwise(F.lit(low_label)))
    return ranks.withColumn("customer_tier", tier)


def customer_ltv_tiers(store: Store, high: float = 0.80, mid: float = 0.40,
                       status: str = "delivered") -> DataFrame:
    """Percentile tiers of lifetime value with counts and value statistics."""
    tiers = _tiered_values(store, high, mid, status).groupBy("customer_tier").agg(
        F.sum("rows").alias("num_customers"),
        F.sum(F.col("lifetime_value") * F.col("rows")).alias("_sum"),
        F.min("lifetime_value").alias("min_ltv"),
        F.max("lifetime_value").alias("max_ltv"),
    )
    return tiers.select(
        "customer_tier",
        F.col("num_customers").cast(T.LongType()).alias("num_customers"),
        ratio_half_up(F.col("_sum"), F.col("num_customers"), num_scale=2)
        .cast(DEC22).alias("avg_ltv"),
        F.col("min_ltv").cast(DEC22).alias("min_ltv"),
        F.col("max_ltv").cast(DEC22).alias("max_ltv"),
    ).orderBy(F.col("avg_ltv").desc(), "customer_tier")


def tier_revenue_share(store: Store, high: float = 0.80, mid: float = 0.40,
                       status: str = "delivered") -> DataFrame:
    """Revenue and share of total per value tier, and its multiple of the low tier."""
    _, _, low_label = _tier_labels(high, mid)
    tiers = _tiered_values(store, high, mid, status).groupBy("customer_tier").agg(
        F.sum(F.col("lifetime_value") * F.col("rows")).cast(DEC22).alias("revenue"))
    # At most three rows, so a window over all of them is trivially small.
    every_tier = Window.partitionBy()
    tiers = tiers.select(
        "*",
        F.sum("revenue").over(every_tier).alias("_all"),
        F.max(F.when(F.col("customer_tier") == low_label, F.col("revenue"))).over(every_tier)
        .alias("_low"),
    )
    return tiers.select(
        "customer_tier",
        "revenue",
        F.when(F.col("_all") == 0, F.lit(None)).otherwise(
            F.col("revenue").cast(T.DoubleType()) / F.col("_all").cast(T.DoubleType())
        ).alias("share"),
        F.when(F.col("_low") == 0, F.lit(None)).otherwise(
            F.col("revenue").cast(T.DoubleType()) / F.col("_low").cast(T.DoubleType())
        ).alias("multiple_of_low"),
    )


def top_customers(store: Store, n: int = 10, status: str = "delivered") -> DataFrame:
    """The customers with the highest lifetime value, with their name."""
    top = customer_ltv(store, status).orderBy(
        F.col("lifetime_value").desc(), "customer_id").limit(n)
    # Only the n winners are named: their ids (n rows) are broadcast to the
    # customers scan instead of aggregating the names of every customer.
    names = store.raw("customers").join(F.broadcast(top.select("customer_id")), "customer_id") \
        .groupBy("customer_id").agg(F.min("full_name").alias("full_name"))
    return top.join(names, "customer_id", "left").select(
        "customer_id", "full_name", "lifetime_value").orderBy(
        F.col("lifetime_value").desc(), "customer_id")


# --------------------------------------------------------------------------
# Monthly revenue trend
# --------------------------------------------------------------------------

def pct_change(current, previous):
    """``round(100 * (current - previous) / previous, 2)`` on money, exact."""
    return ratio_half_up(current - previous, previous, times=100, num_scale=2,
                         den_scale=2).cast(T.DecimalType(10, 2))


def monthly_revenue_trend(store: Store, status: str = "delivered") -> DataFrame:
    """Monthly revenue of delivered orders and the change from the previous month.

    Months without orders are skipped, not filled, so a change spans the gap.
    The window runs over one row per calendar month, a table whose size is
    bounded by the calendar rather than by the data.
    """
    monthly = (
        delivered_orders(store, status)
        .where(F.col("order_date").isNotNull())
        .groupBy(month_label("order_date").alias("month"))
        .agg(F.sum("total_amount").cast(DEC22).alias("monthly_revenue"))
    )
    previous = F.lag("monthly_revenue").over(Window.orderBy("month"))
    return monthly.select(
        "month",
        "monthly_revenue",
        pct_change(F.col("monthly_revenue"), previous).alias("mom_pct_change"),
    ).orderBy("month")


# --------------------------------------------------------------------------
# Stockout risk
# --------------------------------------------------------------------------

def stockout_risk(store: Store, stock_below: int = 20, units_above: int = 10,
                  n: int = 15) -> DataFrame:
    """Low-stock products in high demand, the top ``n`` by units sold.

    Demand covers all time and every order status. Lines are summed per
    product before the join, so a best-selling product costs one row.
    """
    demand = store.rows("order_items", ["order_item_id", "product_id", "quantity"]).groupBy(
        "product_id").agg(
        F.count("order_item_id").alias("times_ordered"),
        F.sum(F.col("quantity").cast(T.LongType())).alias("total_units_sold"),
    )
    low_stock = store.rows(
        "products", ["product_id", "product_name", "stock_quantity"]).where(
        F.col("stock_quantity") < stock_below)
    return (
        low_stock.join(demand, "product_id")
        .where(F.col("total_units_sold") > units_above)
        .orderBy(F.col("total_units_sold").desc(), "product_id")
        .limit(n)
        .select("product_name", "stock_quantity", "times_ordered", "total_units_sold")
    )


# --------------------------------------------------------------------------
# City revenue: the dashboard query
# --------------------------------------------------------------------------

def _day_start(day: str | dt.date):
    text = day.isoformat() if isinstance(day, dt.date) else str(day)
    return F.lit(f"{text} 00:00:00").cast(T.TimestampNTZType())


def matched_rows(store: Store, table: str, other: DataFrame, on: str) -> DataFrame:
    """Distinct rows of ``table`` joined, inner, with ``other`` (one row per ``on``).

    A joined row is its table row plus values fixed by the key, so removing
    repeats after the join equals joining distinct rows; done this way, the
    de-duplication touches only the rows that matched, not the whole table.
    """
    joined = store.raw(table).join(other, on)
    return joined if store.distinct else joined.distinct()


def dashboard_orders(store: Store, status: str, payment: str, start, end) -> DataFrame:
    """Distinct orders of one status and payment method from ``start`` 00:00 to
    ``end`` 00:00, both inclusive.

    On the orders layout (which adds ``order_day``) the filter also ranges
    over the day, and the status and payment tests prune partition folders.
    """
    orders = store.rows("shop_orders")
    in_range = F.col("order_date").between(_day_start(start), _day_start(end))
    if "order_day" in orders.columns:
        # A date range on the laid-out day column lets the scan skip row groups,
        # which a range on the timestamp alone does not.
        days = F.col("order_day").between(F.lit(str(start)).cast(T.DateType()),
                                          F.lit(str(end)).cast(T.DateType()))
        in_range = days & in_range
    return orders.where(
        in_range & status_is("order_status", status) & status_is("payment_method", payment))


def city_revenue(store: Store, status: str = "delivered", payment: str = "cod",
                 start: str = "2024-06-01", end: str = "2025-06-30", n: int = 15) -> DataFrame:
    """Delivered cash-on-delivery orders, revenue and average order value per
    customer city, the top ``n`` cities by revenue.

    Cities are grouped exactly as stored. Orders are summed per customer
    before the join with customers, so a customer with very many orders costs
    one row in the join.
    """
    per_customer = dashboard_orders(store, status, payment, start, end).groupBy(
        "customer_id").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.sum("total_amount").alias("_revenue"),
        F.count("total_amount").alias("_valued"),
    )
    per_city = matched_rows(store, "customers", per_customer, "customer_id").groupBy("city").agg(
        F.sum("_orders").alias("delivered_orders"),
        F.sum("_revenue").cast(DEC22).alias("revenue"),
        F.sum("_valued").alias("_valued"),
    )
    return per_city.select(
        "city",
        F.col("delivered_orders").cast(T.LongType()).alias("delivered_orders"),
        "revenue",
        F.when(F.col("_valued") > 0,
               F.col("revenue") / F.col("_valued").cast(T.DecimalType(20, 0)))
        .cast(T.DecimalType(16, 6)).alias("avg_order_value"),
    ).orderBy(F.col("revenue").desc_nulls_last(), F.col("city").asc_nulls_first()).limit(n)


def city_country_revenue(store: Store, status: str = "delivered", payment: str = "cod",
                         start: str = "2024-06-01", end: str = "2025-06-30") -> DataFrame:
    """The city dashboard with spelling variants merged: city and country are
    trimmed and lower-cased; every city is kept."""
    per_customer = dashboard_orders(store, status, payment, start, end).groupBy(
        "customer_id").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.sum("total_amount").alias("_revenue"),
    )
    matched = matched_rows(store, "customers", per_customer, "customer_id")
    return matched.groupBy(folded("city").alias("city"), folded("country").alias("country")).agg(
        F.sum("_orders").cast(T.LongType()).alias("delivered_orders"),
        F.sum("_revenue").cast(DEC22).alias("revenue"),
    )


__all__ = [
    "top_sellers",
    "category_performance",
    "category_performance_corrected",
    "customer_ltv",
    "customer_ltv_percent_rank",
    "customer_ltv_tiers",
    "tier_revenue_share",
    "top_customers",
    "monthly_revenue_trend",
    "stockout_risk",
    "city_revenue",
    "city_country_revenue",
]
