"""Store analytics beyond the six business reports: rankings, product and
category performance, order mixes, customer behaviour and data anomalies.

Conventions shared by all of them: exactly repeated rows count once; every
order status counts unless a report says otherwise; ratios are null on a zero
denominator; top-n ties break on the smaller id. Line-level facts are summed
per product, order or seller before they meet another table, so the big
tables are reduced map-side and a best-selling product never lands in one
task with all of its lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.functions.columns import (
    folded,
    money_zero,
    month_label,
    ratio_half_up,
    safe_ratio,
    status_is,
)
from souk.operators.ranking import dense_value_ranks, row_numbers
from souk.operators.skew import skew_safe_lookup, weighted_lookup_join
from souk.plans.reports import DEC22, pct_change
from souk.sources.store import Store
from souk.session import checkpointed

DOUBLE = T.DoubleType()


def _lines(store: Store, *cols: str, by: str | None = None) -> DataFrame:
    """Distinct order lines narrowed to ``cols``; see ``Store.rows`` for ``by``."""
    return store.rows("order_items", ["order_item_id", *cols], by=by)


def order_first_dates(store: Store, delivered_only: bool = False,
                      status: str = "delivered") -> DataFrame:
    """Per order id, the earliest non-null order_date among its rows (as ``order_date``).

    With ``delivered_only``, only rows of that status count. Order ids
    without such a date are left out.
    """
    orders = store.raw("shop_orders").where(
        F.col("order_id").isNotNull() & F.col("order_date").isNotNull())
    if delivered_only:
        orders = orders.where(status_is("order_status", status))
    return orders.groupBy("order_id").agg(F.min("order_date").alias("order_date"))


# --------------------------------------------------------------------------
# Sellers
# --------------------------------------------------------------------------

def seller_net_revenue(store: Store) -> DataFrame:
    """Per line seller: gross line revenue minus commission over lines joined,
    inner, with their commission rows."""
    lines = _lines(store, "seller_id", "line_total")
    charges = store.rows(
        "commissions", ["commission_id", "order_item_id", "commission_amount"], by="order_item_id")
    return lines.join(charges.drop("commission_id"), "order_item_id").groupBy("seller_id").agg(
        (F.sum("line_total") - F.sum("commission_amount")).alias("net_seller_revenue"))


def seller_revenue_ranks(store: Store) -> DataFrame:
    """Every seller ranked by net revenue: row number, rank and dense rank.

    Larger nets first; null nets after all others, sharing one rank. The
    ranking never gathers all sellers in one task: ranks come from the table
    of distinct nets, and row numbers from a range partitioning on
    (net, seller id).
    """
    per_seller = checkpointed(seller_net_revenue(store))
    ranks = dense_value_ranks(per_seller, "net_seller_revenue", descending=True)
    totals = ranks.agg(F.sum("rows").alias("n"), F.count(F.lit(1)).alias("d")).first()
    non_null, distinct = int(totals["n"] or 0), int(totals["d"] or 0)
    ranked = weighted_lookup_join(
        per_seller, ranks.withColumn("_all", F.lit(non_null)), key="net_seller_revenue",
        weight="rows", total="_all", payload=["rows_before", "values_before"],
        spread=["seller_id"])
    numbered = row_numbers(
        ranked, [F.col("net_seller_revenue").desc_nulls_last(), F.col("seller_id").asc()])
    return numbered.select(
        "seller_id",
        F.col("net_seller_revenue").cast(T.DecimalType(23, 2)).alias("net_seller_revenue"),
        "row_number",
        (F.coalesce(F.col("rows_before"), F.lit(non_null)) + 1).cast(T.IntegerType())
        .alias("rank"),
        (F.coalesce(F.col("values_before"), F.lit(distinct)) + 1).cast(T.IntegerType())
        .alias("dense_rank"),
    )


def seller_concentration(store: Store, n: int = 10) -> DataFrame:
    """One row: sellers with lines, the top-``n`` sellers' share of gross
    revenue, and the Herfindahl index of seller shares."""
    per_seller = _lines(store, "seller_id", "line_total").where(
        F.col("seller_id").isNotNull()).groupBy("seller_id").agg(
        F.sum("line_total").alias("gross"))
    overall = per_seller.agg(
        F.count(F.lit(1)).alias("sellers"),
        F.sum("gross").alias("_total"),
        F.sum(F.col("gross").cast(DOUBLE) * F.col("gross").cast(DOUBLE)).alias("_squares"),
    ).withColumn("_one", F.lit(1))
    top = per_seller.where(F.col("gross").isNotNull()).orderBy(
        F.col("gross").desc(), "seller_id").limit(n).agg(
        F.sum("gross").alias("_top")).withColumn("_one", F.lit(1))
    both = overall.join(top, "_one", "left")
    total = F.col("_total").cast(DOUBLE)
    usable = F.col("_total").isNotNull() & (F.col("_total") != 0)
    return both.select(
        F.col("sellers").cast(T.LongType()).alias("sellers"),
        F.when(usable, F.coalesce(F.col("_top"), F.lit(0)).cast(DOUBLE) / total).alias("top_share"),
        F.when(usable, F.col("_squares") / (total * total)).alias("hhi"),
    )


def seller_scorecard(store: Store) -> DataFrame:
    """One row per seller: lines, gross revenue, commission on its lines,
    return rows, average valid review rating of its products and listed rating."""
    lines = _lines(store, "seller_id", "line_total")
    charged = store.rows(
        "commissions", ["commission_id", "order_item_id", "commission_amount"],
        by="order_item_id") \
        .groupBy("order_item_id").agg(F.sum("commission_amount").alias("_charged"))
    returned = store.rows(
        "item_returns", ["return_id", "order_item_id"], by="order_item_id") \
        .groupBy("order_item_id").agg(F.count(F.lit(1)).alias("_returns"))
    line_stats = (
        lines.join(charged, "order_item_id", "left")
        .join(returned, "order_item_id", "left")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("line_total").alias("gross_revenue"),
            F.sum("_charged").alias("commission_paid"),
            F.sum("_returns").alias("return_rows"),
        )
    )
    reviews = store.rows("reviews", ["product_id", "rating"]).where(
        F.col("rating").between(1, 5)).groupBy("product_id").agg(
        F.sum(F.col("rating").cast(T.LongType())).alias("_sum"),
        F.count(F.lit(1)).alias("_n"))
    ratings = store.rows("products", ["product_id", "seller_id"]).join(
        reviews, "product_id").groupBy("seller_id").agg(
        (F.sum("_sum").cast(DOUBLE) / F.sum("_n").cast(DOUBLE)).alias("avg_product_rating"))
    sellers = store.raw("sellers").where(F.col("seller_id").isNotNull()).groupBy(
        "seller_id").agg(F.min("rating").alias("listed_rating"))
    return (
        sellers.join(line_stats, "seller_id", "left")
        .join(ratings, "seller_id", "left")
        .select(
            "seller_id",
            F.coalesce("lines", F.lit(0)).cast(T.LongType()).alias("lines"),
            F.coalesce("gross_revenue", money_zero()).cast(DEC22).alias("gross_revenue"),
            F.coalesce("commission_paid", money_zero(20)).cast(T.DecimalType(20, 2))
            .alias("commission_paid"),
            F.coalesce("return_rows", F.lit(0)).cast(T.LongType()).alias("return_rows"),
            "avg_product_rating",
            "listed_rating",
        )
    )


# --------------------------------------------------------------------------
# Products and categories
# --------------------------------------------------------------------------

def best_selling_products(store: Store, n: int = 10) -> DataFrame:
    """The ``n`` products with most units sold, with their revenue."""
    per_product = _lines(store, "product_id", "quantity", "line_total").where(
        F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum(F.col("quantity").cast(T.LongType())).alias("units_sold"),
        F.sum("line_total").cast(DEC22).alias("revenue"))
    return per_product.orderBy(F.col("units_sold").desc_nulls_last(), "product_id").limit(n)


def category_leaders(store: Store, n: int = 3) -> DataFrame:
    """The top ``n`` products by revenue in each category, keeping border ties.

    The per-category rank filter is planned as a window group limit, which
    keeps only each category's leaders in every map task before the shuffle,
    so a category holding most products never reaches one task whole.
    """
    revenue = _lines(store, "product_id", "line_total").groupBy("product_id").agg(
        F.sum("line_total").alias("revenue")).where(F.col("revenue").isNotNull())
    product_categories = store.rows("products", ["product_id", "category_id"]).where(
        F.col("category_id").isNotNull()).select("product_id", "category_id").distinct()
    ranked = product_categories.join(revenue, "product_id").withColumn(
        "rank", F.rank().over(Window.partitionBy("category_id").orderBy(F.col("revenue").desc())))
    return ranked.where(F.col("rank") <= n).select(
        "category_id", "product_id", F.col("revenue").cast(DEC22).alias("revenue"),
        F.col("rank").cast(T.IntegerType()).alias("rank"))


def inventory_turnover(store: Store) -> DataFrame:
    """Units sold over current stock for every product row."""
    units = _lines(store, "product_id", "quantity").groupBy("product_id").agg(
        F.sum(F.col("quantity").cast(T.LongType())).alias("_units"))
    products = store.rows("products", ["product_id", "stock_quantity"])
    units_sold = F.coalesce(F.col("_units"), F.lit(0)).cast(T.LongType())
    return products.join(units, "product_id", "left").select(
        "product_id",
        "stock_quantity",
        units_sold.alias("units_sold"),
        F.when(F.col("stock_quantity") != 0,
               units_sold.cast(DOUBLE) / F.col("stock_quantity").cast(DOUBLE)).alias("turnover"),
    )


def sales_velocity(store: Store, as_of: str | dt.date = "2026-07-01", days: int = 90) -> DataFrame:
    """Units sold per day over the ``days`` days ending ``as_of``, and the days
    of stock left at that pace. A line is dated by its order's earliest date."""
    end = F.lit(str(as_of)).cast(T.DateType())
    start = F.date_sub(end, days)
    dated = order_first_dates(store).select(
        "order_id", F.to_date("order_date").alias("_day")).where(
        (F.col("_day") > start) & (F.col("_day") <= end))
    units = _lines(store, "order_id", "product_id", "quantity", by="order_id").join(dated, "order_id").groupBy(
        "product_id").agg(F.sum(F.col("quantity").cast(T.LongType())).alias("units"))
    stock = store.raw("products").groupBy("product_id").agg(
        F.min("stock_quantity").alias("stock_quantity"))
    per_day = F.col("units").cast(DOUBLE) / F.lit(float(days))
    return units.join(stock, "product_id", "left").select(
        "product_id",
        "units",
        per_day.alias("units_per_day"),
        "stock_quantity",
        F.when(per_day != 0, F.col("stock_quantity").cast(DOUBLE) / per_day).alias("days_of_stock"),
    )


def category_growth(store: Store, status: str = "delivered") -> DataFrame:
    """Monthly delivered line revenue per category, with the change from the
    category's previous month."""
    months = order_first_dates(store, delivered_only=True, status=status).select(
        "order_id", month_label("order_date").alias("month"))
    per_product = _lines(store, "order_id", "product_id", "line_total", by="order_id").join(
        months, "order_id").groupBy("product_id", "month").agg(
        F.sum("line_total").alias("_revenue"))
    product_categories = store.rows("products", ["product_id", "category_id"]).where(
        F.col("category_id").isNotNull()).select("product_id", "category_id").distinct()
    monthly = per_product.join(product_categories, "product_id").groupBy(
        "category_id", "month").agg(F.sum("_revenue").cast(DEC22).alias("revenue"))
    previous = F.lag("revenue").over(Window.partitionBy("category_id").orderBy("month"))
    return monthly.select(
        "category_id", "month", "revenue",
        pct_change(F.col("revenue"), previous).alias("mom_pct_change"))


def seller_monthly_growth(store: Store, status: str = "delivered") -> DataFrame:
    """Monthly delivered line revenue per seller, with the change from the
    seller's previous month that has revenue rows.

    A line counts when its order has a delivered row with a date, in the
    month of the earliest such row. The window runs over one seller's months,
    bounded by the calendar, never over all sellers at once.
    """
    months = order_first_dates(store, delivered_only=True, status=status).select(
        "order_id", month_label("order_date").alias("month"))
    monthly = _lines(store, "order_id", "seller_id", "line_total", by="order_id").where(
        F.col("seller_id").isNotNull()).join(months, "order_id").groupBy(
        "seller_id", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("line_total").cast(DEC22).alias("revenue"))
    previous = F.lag("revenue").over(Window.partitionBy("seller_id").orderBy("month"))
    return monthly.select(
        "seller_id", "month", F.col("lines").cast(T.LongType()).alias("lines"), "revenue",
        pct_change(F.col("revenue"), previous).alias("mom_pct_change"))


def product_return_rates(store: Store) -> DataFrame:
    """Return rows per line for every product that has sold."""
    returned = store.rows(
        "item_returns", ["return_id", "order_item_id"], by="order_item_id").groupBy(
        "order_item_id").agg(F.count(F.lit(1)).alias("_returns"))
    per_product = _lines(store, "product_id").where(F.col("product_id").isNotNull()).join(
        returned, "order_item_id", "left").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("_returns"), F.lit(0)).alias("return_rows"))
    return per_product.select(
        "product_id",
        F.col("lines").cast(T.LongType()).alias("lines"),
        F.col("return_rows").cast(T.LongType()).alias("return_rows"),
        ratio_half_up(F.col("return_rows"), F.col("lines"), times=100)
        .cast(T.DecimalType(10, 2)).alias("return_rate_pct"),
    )


def seller_return_rates(store: Store) -> DataFrame:
    """Per line seller: lines sold, return rows on them, the return rate in
    percent and the refunds paid, every order status.

    Returns are counted per line where the lines are already partitioned by
    line id, then summed per seller with map-side partial aggregation.
    """
    returned = store.rows(
        "item_returns", ["return_id", "order_item_id", "refund_amount"],
        by="order_item_id").groupBy("order_item_id").agg(
        F.count(F.lit(1)).alias("_returns"), F.sum("refund_amount").alias("_refund"))
    per_seller = _lines(store, "seller_id").where(F.col("seller_id").isNotNull()).join(
        returned, "order_item_id", "left").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("_returns"), F.lit(0)).alias("return_rows"),
        F.sum("_refund").alias("refund_total"))
    return per_seller.select(
        "seller_id",
        F.col("lines").cast(T.LongType()).alias("lines"),
        F.col("return_rows").cast(T.LongType()).alias("return_rows"),
        ratio_half_up(F.col("return_rows"), F.col("lines"), times=100)
        .cast(T.DecimalType(10, 2)).alias("return_rate_pct"),
        F.col("refund_total").cast(T.DecimalType(20, 2)).alias("refund_total"))


def return_reasons_by_category(store: Store) -> DataFrame:
    """Returns and refunds per product category and normalised return reason."""
    returns = store.rows(
        "item_returns", ["return_id", "order_item_id", "return_reason",
                                          "refund_amount"], by="order_item_id")
    per_product = returns.join(_lines(store, "product_id"), "order_item_id").groupBy(
        "product_id", folded("return_reason").alias("reason")).agg(
        F.count(F.lit(1)).alias("_returns"), F.sum("refund_amount").alias("_refund"))
    products = store.rows("products", ["product_id", "category_id"])
    return per_product.join(products, "product_id").groupBy("category_id", "reason").agg(
        F.sum("_returns").cast(T.LongType()).alias("returns"),
        F.sum("_refund").cast(T.DecimalType(20, 2)).alias("refund_total"))


def product_review_summary(store: Store) -> DataFrame:
    """Review count, average valid rating and share of low ratings per product."""
    valid = F.col("rating").between(1, 5)
    per_product = store.rows("reviews").where(F.col("product_id").isNotNull()).groupBy(
        "product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(valid, 1)).alias("rated"),
        F.sum(F.when(valid, F.col("rating").cast(T.LongType()))).alias("_sum"),
        F.count(F.when(F.col("rating").between(1, 2), 1)).alias("_low"),
    )
    return per_product.select(
        "product_id",
        F.col("reviews").cast(T.LongType()).alias("reviews"),
        F.col("rated").cast(T.LongType()).alias("rated"),
        safe_ratio(F.col("_sum"), F.col("rated")).alias("avg_rating"),
        safe_ratio(F.col("_low"), F.col("rated")).alias("low_share"),
    )


def category_rating_histogram(store: Store) -> DataFrame:
    """How valid review ratings spread over 1 to 5 in each product category."""
    reviews = store.rows("reviews").where(F.col("rating").between(1, 5))
    per_product = reviews.groupBy("product_id", "rating").agg(F.count(F.lit(1)).alias("_n"))
    products = store.rows("products", ["product_id", "category_id"])
    counts = per_product.join(products, "product_id").groupBy("category_id", "rating").agg(
        F.sum("_n").alias("reviews"))
    in_category = Window.partitionBy("category_id")
    return counts.select(
        "category_id",
        F.col("rating").cast(T.ByteType()).alias("rating"),
        F.col("reviews").cast(T.LongType()).alias("reviews"),
        (F.col("reviews").cast(DOUBLE) / F.sum("reviews").over(in_category).cast(DOUBLE))
        .alias("share"),
    )


def co_purchased_products(store: Store, min_orders: int = 5) -> DataFrame:
    """Pairs of products bought in the same order, with the number of such orders.

    Each order contributes the pairs of its own distinct products, so the work
    is the size of the co-occurrence relation itself; the pair counts are
    combined map-side, so a pair of best sellers meeting in very many orders
    is summed in every task before the shuffle.
    """
    baskets = _lines(store, "order_id", "product_id", by="order_id").where(
        F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "order_id", "product_id").distinct()
    a = baskets.select("order_id", F.col("product_id").alias("product_a"))
    b = baskets.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)


# --------------------------------------------------------------------------
# Orders over time
# --------------------------------------------------------------------------

def _dated_orders(store: Store) -> DataFrame:
    return store.rows("shop_orders").where(F.col("order_date").isNotNull())


def payment_method_mix(store: Store) -> DataFrame:
    """Orders and value per month and payment method, with each method's share."""
    counts = _dated_orders(store).groupBy(
        month_label("order_date").alias("month"),
        folded("payment_method").alias("payment_method")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast(DEC22).alias("order_value"))
    in_month = Window.partitionBy("month")
    return counts.select(
        "month", "payment_method",
        F.col("orders").cast(T.LongType()).alias("orders"), "order_value",
        (F.col("orders").cast(DOUBLE) / F.sum("orders").over(in_month).cast(DOUBLE))
        .alias("order_share"))


def order_status_mix(store: Store) -> DataFrame:
    """How the orders of each month end up, by normalised status."""
    counts = _dated_orders(store).groupBy(
        month_label("order_date").alias("month"),
        folded("order_status").alias("order_status")).agg(F.count(F.lit(1)).alias("orders"))
    in_month = Window.partitionBy("month")
    return counts.select(
        "month", "order_status", F.col("orders").cast(T.LongType()).alias("orders"),
        (F.col("orders").cast(DOUBLE) / F.sum("orders").over(in_month).cast(DOUBLE))
        .alias("share"))


def daily_revenue_rolling(store: Store, status: str = "delivered") -> DataFrame:
    """Daily delivered revenue with trailing 7- and 30-day totals.

    The windows run over one row per calendar day with orders, a table
    bounded by the calendar, ranging over day numbers so that days without
    orders count as zero.
    """
    daily = store.rows("shop_orders").where(
        status_is("order_status", status) & F.col("order_date").isNotNull()).groupBy(
        F.to_date("order_date").alias("day")).agg(
        F.coalesce(F.sum("total_amount"), money_zero()).cast(DEC22).alias("revenue"))
    day_number = F.unix_date("day")
    by_day = Window.orderBy(day_number)
    return daily.select(
        "day", "revenue",
        F.sum("revenue").over(by_day.rangeBetween(-6, 0)).cast(DEC22).alias("revenue_7d"),
        F.sum("revenue").over(by_day.rangeBetween(-29, 0)).cast(DEC22).alias("revenue_30d"),
    )


def refund_totals_by_month(store: Store) -> DataFrame:
    """Returns, refunds and returned lines per month of return."""
    return store.rows("item_returns").where(F.col("return_date").isNotNull()).groupBy(
        month_label("return_date").alias("month")).agg(
        F.count(F.lit(1)).alias("returns"),
        F.sum("refund_amount").cast(T.DecimalType(20, 2)).alias("refund_total"),
        F.countDistinct("order_item_id").alias("lines_returned"))


def multi_seller_orders(store: Store) -> DataFrame:
    """Per month, the orders whose lines come from two or more sellers."""
    sellers_per_order = _lines(store, "order_id", "seller_id", by="order_id").where(
        F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.countDistinct("seller_id").alias("_sellers"))
    months = order_first_dates(store).select("order_id", month_label("order_date").alias("month"))
    per_month = sellers_per_order.join(months, "order_id").groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("_sellers") >= 2, 1)).alias("multi_seller_orders"))
    return per_month.select(
        "month", F.col("orders").cast(T.LongType()).alias("orders"),
        F.col("multi_seller_orders").cast(T.LongType()).alias("multi_seller_orders"),
        safe_ratio(F.col("multi_seller_orders"), F.col("orders")).alias("share"))


def basket_size_stats(store: Store) -> DataFrame:
    """Per month: average lines, units and value per order, and the largest basket."""
    baskets = _lines(store, "order_id", "quantity", "line_total", by="order_id").where(
        F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.col("quantity").cast(T.LongType())).alias("_units"),
        F.coalesce(F.sum("line_total"), money_zero()).alias("_value"))
    months = order_first_dates(store).select("order_id", month_label("order_date").alias("month"))
    return baskets.join(months, "order_id").groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("_lines").cast(DOUBLE)).alias("avg_lines"),
        F.avg(F.col("_units").cast(DOUBLE)).alias("avg_units"),
        F.avg(F.col("_value").cast(DOUBLE)).alias("avg_value"),
        F.max("_lines").cast(T.LongType()).alias("max_lines"))


# --------------------------------------------------------------------------
# Customers
# --------------------------------------------------------------------------

def _delivered_with_customer(store: Store, status: str) -> DataFrame:
    return store.rows("shop_orders").where(
        status_is("order_status", status) & F.col("order_date").isNotNull()
        & F.col("customer_id").isNotNull())


def customer_rfm(store: Store, as_of: str | dt.date = "2026-07-01",
                 status: str = "delivered") -> DataFrame:
    """Recency, frequency and monetary value of every customer with delivered orders."""
    end = F.lit(str(as_of)).cast(T.DateType())
    per_customer = _delivered_with_customer(store, status).groupBy("customer_id").agg(
        F.to_date(F.max("order_date")).alias("last_order_date"),
        F.countDistinct("order_id").alias("frequency"),
        F.coalesce(F.sum("total_amount"), money_zero()).cast(DEC22).alias("monetary"))
    return per_customer.select(
        "customer_id", "last_order_date",
        F.datediff(end, F.col("last_order_date")).cast(T.IntegerType()).alias("recency_days"),
        F.col("frequency").cast(T.LongType()).alias("frequency"), "monetary")


def _month_index(c) -> F.Column:
    return F.year(c) * 12 + F.month(c)


def signup_cohort_retention(store: Store, status: str = "delivered") -> DataFrame:
    """Share of each signup-month cohort with a delivered order k months later."""
    signups = store.raw("customers").where(F.col("customer_id").isNotNull()).groupBy(
        "customer_id").agg(F.min("signup_date").alias("_signup")).where(
        F.col("_signup").isNotNull())
    cohorts = signups.select("customer_id", _month_index(F.col("_signup")).alias("_cohort"),
                             month_label("_signup").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active_months = _delivered_with_customer(store, status).select(
        "customer_id", _month_index(F.col("order_date")).alias("_month")).distinct()
    active = active_months.join(cohorts, "customer_id").select(
        "customer_id", "cohort_month",
        (F.col("_month") - F.col("_cohort")).alias("month_offset")).where(
        F.col("month_offset") >= 0)
    counts = active.groupBy("cohort_month", "month_offset").agg(
        F.count(F.lit(1)).alias("active_customers"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        F.col("month_offset").cast(T.IntegerType()).alias("month_offset"),
        F.col("active_customers").cast(T.LongType()).alias("active_customers"),
        F.col("cohort_size").cast(T.LongType()).alias("cohort_size"),
        (F.col("active_customers").cast(DOUBLE) / F.col("cohort_size").cast(DOUBLE))
        .alias("retention"))


def repeat_purchase_rate(store: Store, status: str = "delivered") -> DataFrame:
    """Per month, buying customers who had bought in an earlier month, and their share."""
    buyer_months = _delivered_with_customer(store, status).select(
        "customer_id", month_label("order_date").alias("month")).distinct()
    # One row per customer and month with orders: bounded by the calendar per customer.
    first = F.min("month").over(Window.partitionBy("customer_id"))
    flagged = buyer_months.withColumn("_returning", F.col("month") > first)
    per_month = flagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("_returning"), 1)).alias("returning_buyers"))
    return per_month.select(
        "month", F.col("buyers").cast(T.LongType()).alias("buyers"),
        F.col("returning_buyers").cast(T.LongType()).alias("returning_buyers"),
        safe_ratio(F.col("returning_buyers"), F.col("buyers")).alias("repeat_rate"))


# --------------------------------------------------------------------------
# Anomalies
# --------------------------------------------------------------------------

def unverified_reviews(store: Store) -> DataFrame:
    """Reviews whose author never ordered the reviewed product (any status)."""
    buyers = store.raw("shop_orders").select("order_id", "customer_id").where(
        F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()).distinct()
    bought = _lines(store, "order_id", "product_id", by="order_id").where(
        F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    purchases = bought.join(buyers, "order_id").select("customer_id", "product_id").distinct()
    reviews = store.rows("reviews").where(
        F.col("product_id").isNotNull() & F.col("customer_id").isNotNull())
    return reviews.join(purchases, ["customer_id", "product_id"], "left_anti").select(
        "review_id", "product_id", "customer_id", "rating", "review_date")


def date_anomalies(store: Store) -> DataFrame:
    """Orders placed before their customer signed up, and returns dated
    before their order."""
    orders = store.rows("shop_orders").select(
        "order_id", "customer_id", F.to_date("order_date").alias("_day"))
    signups = store.raw("customers").select("customer_id", "signup_date").where(
        F.col("customer_id").isNotNull() & F.col("signup_date").isNotNull()).distinct()
    # Orders meet their customer's signup dates one by one; a customer with
    # very many orders is broadcast and its orders salted across tasks.
    early_orders = skew_safe_lookup(
        orders, signups, "customer_id", ["signup_date"], spread=["order_id", "_day"],
        weights_from=store.raw("shop_orders").select("customer_id")).where(
        F.col("_day") < F.col("signup_date")).select(
        F.lit("order_before_signup").alias("issue"),
        F.col("order_id").alias("row_id"),
        F.col("_day").alias("event_date"),
        F.col("signup_date").alias("reference_date"))
    order_days = store.raw("shop_orders").select(
        "order_id", F.to_date("order_date").alias("_order_day")).where(
        F.col("order_id").isNotNull() & F.col("_order_day").isNotNull()).distinct()
    returns = store.rows(
        "item_returns", ["return_id", "order_item_id", "return_date"], by="order_item_id")
    early_returns = returns.join(_lines(store, "order_id"), "order_item_id").join(
        order_days, "order_id").where(F.col("return_date") < F.col("_order_day")).select(
        F.lit("return_before_order").alias("issue"),
        F.col("return_id").alias("row_id"),
        F.col("return_date").alias("event_date"),
        F.col("_order_day").alias("reference_date"))
    return early_orders.unionByName(early_returns).distinct()
