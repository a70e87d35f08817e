"""Runnable jobs: each takes a Spark session and the folder of the store's
Parquet tables (``<root>/<table>.parquet``) and returns a DataFrame.

These are the entry points a scheduler or notebook calls; the functions they
wrap take a ``Store`` and parameters, for use from other code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.plans import (
    accounts, buyer_sketches, estimates, forecasts, influence, insights, load, money, quality, repurchase, reports,
    segments, settlement,
)
from souk.session import fresh_folder
from souk.sources import csv_io, layout
from souk.sources.store import Store


def _store(spark: SparkSession, root: str) -> Store:
    return Store.open(spark, root)


# Reports ------------------------------------------------------------------

def top_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Sellers by revenue net of platform commission."""
    return reports.top_sellers(_store(spark, root))


def category_performance(spark: SparkSession, root: str) -> DataFrame:
    """Products, revenue, average rating and return rate per category, as the store's
    long-standing category report defines them."""
    return reports.category_performance(_store(spark, root))


def category_performance_corrected(spark: SparkSession, root: str) -> DataFrame:
    """The category report counting each line, review and return once."""
    return reports.category_performance_corrected(_store(spark, root))


def customer_ltv(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime value of every customer: the total of its delivered orders."""
    return reports.customer_ltv(_store(spark, root))


def customer_ltv_percent_rank(spark: SparkSession, root: str) -> DataFrame:
    """Exact percentile rank of every customer's lifetime value."""
    return reports.customer_ltv_percent_rank(_store(spark, root))


def customer_ltv_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Percentile tiers of lifetime value with counts and value statistics."""
    return reports.customer_ltv_tiers(_store(spark, root))


def tier_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and share of total per value tier, and its multiple of the low tier."""
    return reports.tier_revenue_share(_store(spark, root))


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    """The customers with the highest lifetime value, with their name."""
    return reports.top_customers(_store(spark, root))


def monthly_revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue of delivered orders and the change from the previous month."""
    return reports.monthly_revenue_trend(_store(spark, root))


def stockout_risk(spark: SparkSession, root: str) -> DataFrame:
    """Low-stock products in high demand, the top ``n`` by units sold."""
    return reports.stockout_risk(_store(spark, root))


def city_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Delivered cash-on-delivery orders, revenue and average order value per customer city,
    the top ``n`` cities by revenue."""
    return reports.city_revenue(_store(spark, root))


def city_country_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The city dashboard with spelling variants merged: city and country are trimmed and
    lower-cased; every city is kept."""
    return reports.city_country_revenue(_store(spark, root))


# Analytics ----------------------------------------------------------------

def seller_revenue_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Every seller ranked by net revenue: row number, rank and dense rank."""
    return insights.seller_revenue_ranks(_store(spark, root))


def seller_concentration(spark: SparkSession, root: str) -> DataFrame:
    """One row: sellers with lines, the top-``n`` sellers' share of gross revenue, and the
    Herfindahl index of seller shares."""
    return insights.seller_concentration(_store(spark, root))


def seller_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One row per seller: lines, gross revenue, commission on its lines, return rows, average
    valid review rating of its products and listed rating."""
    return insights.seller_scorecard(_store(spark, root))


def best_selling_products(spark: SparkSession, root: str) -> DataFrame:
    """The ``n`` products with most units sold, with their revenue."""
    return insights.best_selling_products(_store(spark, root))


def category_leaders(spark: SparkSession, root: str) -> DataFrame:
    """The top ``n`` products by revenue in each category, keeping border ties."""
    return insights.category_leaders(_store(spark, root))


def inventory_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Units sold over current stock for every product row."""
    return insights.inventory_turnover(_store(spark, root))


def sales_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per day over the ``days`` days ending ``as_of``, and the days of stock left
    at that pace. A line is dated by its order's earliest date."""
    return insights.sales_velocity(_store(spark, root))


def category_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly delivered line revenue per category, with the change from the category's
    previous month."""
    return insights.category_growth(_store(spark, root))


def seller_monthly_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly delivered line revenue per seller, with the change from the seller's previous
    month that has revenue rows."""
    return insights.seller_monthly_growth(_store(spark, root))


def product_return_rates(spark: SparkSession, root: str) -> DataFrame:
    """Return rows per line for every product that has sold."""
    return insights.product_return_rates(_store(spark, root))


def seller_return_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per line seller: lines sold, return rows on them, the return rate in percent and the
    refunds paid."""
    return insights.seller_return_rates(_store(spark, root))


def return_reasons_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Returns and refunds per product category and normalised return reason."""
    return insights.return_reasons_by_category(_store(spark, root))


def product_review_summary(spark: SparkSession, root: str) -> DataFrame:
    """Review count, average valid rating and share of low ratings per product."""
    return insights.product_review_summary(_store(spark, root))


def category_rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    """How valid review ratings spread over 1 to 5 in each product category."""
    return insights.category_rating_histogram(_store(spark, root))


def co_purchased_products(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products bought in the same order, with the number of such orders."""
    return insights.co_purchased_products(_store(spark, root))


def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    """Orders and value per month and payment method, with each method's share."""
    return insights.payment_method_mix(_store(spark, root))


def order_status_mix(spark: SparkSession, root: str) -> DataFrame:
    """How the orders of each month end up, by normalised status."""
    return insights.order_status_mix(_store(spark, root))


def daily_revenue_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Daily delivered revenue with trailing 7- and 30-day totals."""
    return insights.daily_revenue_rolling(_store(spark, root))


def refund_totals_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Returns, refunds and returned lines per month of return."""
    return insights.refund_totals_by_month(_store(spark, root))


def multi_seller_orders(spark: SparkSession, root: str) -> DataFrame:
    """Per month, the orders whose lines come from two or more sellers."""
    return insights.multi_seller_orders(_store(spark, root))


def basket_size_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per month: average lines, units and value per order, and the largest basket."""
    return insights.basket_size_stats(_store(spark, root))


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary value of every customer with delivered orders."""
    return insights.customer_rfm(_store(spark, root))


def signup_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each signup-month cohort with a delivered order k months later."""
    return insights.signup_cohort_retention(_store(spark, root))


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per month, buying customers who had bought in an earlier month, and their share."""
    return insights.repeat_purchase_rate(_store(spark, root))


def unverified_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews whose author never ordered the reviewed product (any status)."""
    return insights.unverified_reviews(_store(spark, root))


def date_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Orders placed before their customer signed up, and returns dated before their order."""
    return insights.date_anomalies(_store(spark, root))


# Money --------------------------------------------------------------------

def price_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Price lines from the catalogue: the product's seller and current price, and ``line_total
    = unit_price * quantity``."""
    return money.price_order_lines(_store(spark, root))


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Order totals derived from the store's distinct lines."""
    return money.store_order_totals(_store(spark, root))


def compute_commissions(spark: SparkSession, root: str) -> DataFrame:
    """The platform commission of every distinct line, whatever the order status."""
    return money.store_commissions(_store(spark, root))


def reconcile_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose stored total is missing or differs from the sum of their lines."""
    return money.reconcile_order_totals(_store(spark, root))


def reconcile_commissions(spark: SparkSession, root: str) -> DataFrame:
    """Lines charged no commission, several, or an amount other than the rule's."""
    return money.reconcile_commissions(_store(spark, root))


def seller_commission_statement(spark: SparkSession, root: str) -> DataFrame:
    """Per seller and order month: lines, gross revenue, commission and net payout."""
    return money.seller_commission_statement(_store(spark, root))


def refund_audit(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose refunds add up to more than the line's total."""
    return money.refund_audit(_store(spark, root))


def build_order_facts(spark: SparkSession, root: str) -> DataFrame:
    """Write the order fact table as Parquet at ``path`` and return it read back."""
    return money.write_order_facts(_store(spark, root), fresh_folder(spark, "order-facts"))


# Integrity ----------------------------------------------------------------

def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values held by two or more rows (repeats included), and null keys."""
    return quality.check_primary_keys(_store(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Values that collide, ignoring case, across two or more different ids."""
    return quality.check_unique(_store(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Required columns that are null, per table, column and row (one pass per table)."""
    return quality.check_not_null(_store(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """References to parent rows that do not exist, over the eleven foreign keys."""
    return quality.check_foreign_keys(_store(spark, root))


def check_enums(spark: SparkSession, root: str) -> DataFrame:
    """Order statuses and payment methods outside their allowed values."""
    return quality.check_enums(_store(spark, root))


def check_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Review ratings outside one to five."""
    return quality.check_ranges(_store(spark, root))


def check_type_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Text values longer, in characters, than their declared length."""
    return quality.check_type_bounds(_store(spark, root))


def apply_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Write products and orders with their defaults filled into ``out_dir``; return how many
    rows each default filled."""
    return quality.apply_defaults(_store(spark, root), fresh_folder(spark, "defaults"))


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """Give rows without an id consecutive ids after the largest existing one."""
    return quality.assign_ids(_store(spark, root).raw("reviews"))


def data_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts per table and rule: distinct rows breaking each rule."""
    return quality.data_quality_summary(_store(spark, root))


# Loading, layouts and exchange --------------------------------------------

def load_tables(spark: SparkSession, root: str, out_dir: str | None = None,
                run: str | None = None) -> DataFrame:
    """Validate and write the nine tables under ``out_dir``; count loaded and rejected distinct
    rows per table. The name of a stopped ``run`` resumes it."""
    return load.load_tables(_store(spark, root), out_dir or fresh_folder(spark, "load"), run)


def rebuild_store(spark: SparkSession, root: str, out_dir: str | None = None,
                  run: str | None = None) -> DataFrame:
    """Nightly rebuild: load and validate, lay out orders and customers, and write the six
    business reports. The name of a stopped ``run`` resumes it."""
    return load.rebuild_store(_store(spark, root), out_dir or fresh_folder(spark, "rebuild"), run)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every store table, repeats included, and the grand total."""
    return load.table_row_counts(_store(spark, root))


def layout_orders(spark: SparkSession, root: str) -> DataFrame:
    """Write the orders layout (by status and payment, sorted by day) and read it back."""
    return layout.layout_orders(_store(spark, root).raw("shop_orders"),
                                fresh_folder(spark, "orders-layout"))


def layout_customers(spark: SparkSession, root: str) -> DataFrame:
    """Write customers range-clustered by city and read them back."""
    return layout.layout_customers(_store(spark, root).raw("customers"),
                                   fresh_folder(spark, "customers-layout"))


def export_csv_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write every table as a CSV folder under ``out_dir`` and check the round trip."""
    return csv_io.export_csv_tables(_store(spark, root), fresh_folder(spark, "csv-export"))


# Estimates, samples and segments ------------------------------------------

def approx_ltv_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles (deciles by default) of customer lifetime value."""
    return estimates.approx_ltv_quantiles(_store(spark, root))


def approx_distinct_buyers_per_seller(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers who bought from each seller (any status)."""
    return estimates.approx_distinct_buyers_per_seller(_store(spark, root))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-hitter products: every product with at least ``share`` of all units sold."""
    return estimates.approx_top_products(_store(spark, root))


def sample_orders_by_status(spark: SparkSession, root: str) -> DataFrame:
    """A stratified sample of distinct orders: the same fraction of every status."""
    return estimates.sample_orders_by_status(_store(spark, root))


def customer_segments_kmeans(spark: SparkSession, root: str) -> DataFrame:
    """Assign every customer to one of ``k`` RFM segments."""
    return segments.customer_segments_kmeans(_store(spark, root))


# Persons, forecasts and payouts --------------------------------------------

def merge_duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    """Merge accounts that share an email into one person and write customers, orders and reviews accordingly."""
    return accounts.merge_duplicate_customers(_store(spark, root), fresh_folder(spark, "merged-customers"))


def customer_value_forecast(spark: SparkSession, root: str) -> DataFrame:
    """What each customer is expected to spend in the next six months, with the same forecast half a year back."""
    return forecasts.customer_value_forecast(_store(spark, root))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Units of every product expected to be sold next month, and what the stock falls short by."""
    return forecasts.demand_forecast(_store(spark, root))


def repurchase_survival(spark: SparkSession, root: str) -> DataFrame:
    """The share of customers who have not bought again after each number of days."""
    return repurchase.repurchase_survival(_store(spark, root))


def settle_seller_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Write the monthly payout of every seller, less commission, refunds and earlier debt."""
    return settlement.settle_seller_accounts(_store(spark, root), fresh_folder(spark, "payouts"))


def buyer_sketches_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Write a small summary of each day's buyers and estimate monthly, total and returning buyers from them."""
    return buyer_sketches.buyer_sketches_by_day(_store(spark, root), fresh_folder(spark, "daily-buyers"))


def seller_influence_rank(spark: SparkSession, root: str) -> DataFrame:
    """Sellers scored by how many of their buyers go on to other sellers, directly or through further ones."""
    return influence.seller_influence_rank(_store(spark, root))
