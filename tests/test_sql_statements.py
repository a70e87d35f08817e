"""Every query with a plain-SQL statement agrees with it, row for row.

Runs on the sf0.01 tables and on the small copy with nulls, repeated rows
and repeated keys.
"""

import os

import pytest
from sql_check import close, duck, first_difference, normalize

from souk import jobs
from souk.statements import result_sql, result_sql_names

# Reports whose row order is part of the result.
ORDERED = {
    "top_sellers", "category_performance", "category_performance_corrected",
    "customer_ltv_tiers", "monthly_revenue_trend", "stockout_risk", "city_revenue",
    "top_customers", "best_selling_products",
}

NAMES = [n for n in result_sql_names() if hasattr(jobs, n)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    got = getattr(jobs, name)(spark, root)
    con = duck(root)
    res = con.execute(result_sql(name))
    want_cols = [d[0] for d in res.description]
    want = res.fetchall()
    assert got.columns == want_cols
    ordered = name in ORDERED
    a = normalize([tuple(r) for r in got.collect()], ordered)
    b = normalize(want, ordered)
    assert close(a, b), (len(a), len(b), first_difference(a, b))
