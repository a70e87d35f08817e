"""Physical plans: no Python in the hot path, pruned scans, pushed filters,
and results that do not depend on how the data is partitioned."""

import os

import pytest

from souk import jobs

LAZY_JOBS = [
    "top_sellers", "category_performance", "category_performance_corrected", "customer_ltv",
    "customer_ltv_tiers", "monthly_revenue_trend", "stockout_risk", "city_revenue",
    "city_country_revenue", "seller_concentration", "seller_scorecard",
    "best_selling_products", "category_leaders", "inventory_turnover", "sales_velocity",
    "category_growth", "product_return_rates", "return_reasons_by_category",
    "co_purchased_products", "payment_method_mix", "customer_rfm", "unverified_reviews",
    "order_totals", "reconcile_commissions", "refund_audit", "check_foreign_keys",
    "data_quality_summary",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_in_the_plan(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_line_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.top_sellers(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<order_item_id:bigint,order_id:bigint,seller_id:bigint," \
           "line_total:decimal(12,2)>" in plan
    assert "quantity" not in plan and "unit_price" not in plan


def test_dashboard_pushes_the_date_range_into_the_scan(spark, data_dir):
    plan = _plan(jobs.city_revenue(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date," in plan


@pytest.mark.parametrize("name", ["customer_ltv_percent_rank", "seller_revenue_ranks",
                                  "assign_ids"])
def test_ranks_do_not_depend_on_partitioning(spark, data_dir, name):
    root = os.path.join(data_dir, "sf0.01")
    job = getattr(jobs, name)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        few = sorted(map(tuple, job(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    many = sorted(map(tuple, job(spark, root).collect()))
    assert few == many
