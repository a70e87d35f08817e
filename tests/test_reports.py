"""The six reports on the hand-made store, with results worked out by hand."""

from decimal import Decimal as D

from golden import as_tuples, golden_store

from souk.plans import reports


def test_top_sellers_keeps_same_named_sellers_apart(spark):
    got = as_tuples(reports.top_sellers(golden_store(spark)))
    assert got == [
        ("Acme, Inc.", 3, D("1100.00"), D("132.00"), D("968.00")),
        ("Acme, Inc.", 5, D("650.50"), D("78.05"), D("572.45")),
    ]


def test_category_performance_reproduces_fan_out(spark):
    got = as_tuples(reports.category_performance(golden_store(spark)))
    assert got == [
        ("Audio", 3, D("2750.00"), D("3.10"), D("16.67")),
        ("Kitchen", 1, D("140.70"), None, D("66.67")),
        ("Garden", 1, None, D("3.00"), None),
    ]


def test_category_performance_corrected(spark):
    got = as_tuples(reports.category_performance_corrected(golden_store(spark)))
    assert got == [
        ("Audio", 3, D("1650.00"), D("2.75"), D("16.67")),
        ("Kitchen", 1, D("100.50"), None, D("66.67")),
        ("Garden", 1, None, D("3.00"), None),
    ]


def test_customer_ltv(spark):
    got = sorted(as_tuples(reports.customer_ltv(golden_store(spark))))
    assert got == [(1, D("600.00")), (2, D("440.20")), (3, D("200.00")),
                   (4, D("40.20")), (5, D("0.00")), (6, D("0.00"))]


def test_customer_ltv_tiers_upper_tier_takes_border(spark):
    got = as_tuples(reports.customer_ltv_tiers(golden_store(spark)))
    assert got == [
        ("High Value (top 20%)", 2, D("520.10"), D("440.20"), D("600.00")),
        ("Mid Value", 2, D("120.10"), D("40.20"), D("200.00")),
        ("Low Value (bottom 40%)", 2, D("0.00"), D("0.00"), D("0.00")),
    ]


def test_percent_rank_ties_share(spark):
    got = dict((r[0], r[2]) for r in as_tuples(
        reports.customer_ltv_percent_rank(golden_store(spark))))
    assert got == {1: 1.0, 2: 0.8, 3: 0.6, 4: 0.4, 5: 0.0, 6: 0.0}


def test_monthly_trend_spans_gaps(spark):
    got = as_tuples(reports.monthly_revenue_trend(golden_store(spark)))
    assert got == [
        ("2024-06", D("600.00"), None),
        ("2024-07", D("440.20"), D("-26.63")),
        ("2025-06", D("240.20"), D("-45.43")),
    ]


def test_stockout_thresholds_are_strict(spark):
    got = as_tuples(reports.stockout_risk(golden_store(spark)))
    assert got == [("Speaker", 19, 3, 11)]


def test_city_revenue_bounds_and_null_city(spark):
    got = as_tuples(reports.city_revenue(golden_store(spark)))
    assert got == [("Pune", 1, D("600.00"), D("600.000000")),
                   (None, 1, D("200.00"), D("200.000000"))]


def test_repeated_rows_count_once(spark):
    store = golden_store(spark, extra={
        "shop_orders": golden_store(spark).raw("shop_orders").collect()[:1],
        "order_items": [(1, 1, 1, 1, 4, D("100.00"), D("400.00"))],
    })
    got = as_tuples(reports.top_sellers(store))
    assert got[0] == ("Acme, Inc.", 3, D("1100.00"), D("132.00"), D("968.00"))
    assert sorted(as_tuples(reports.customer_ltv(store)))[0] == (1, D("600.00"))


def test_store_declared_distinct_gives_the_same_reports(spark):
    plain = golden_store(spark)
    declared = type(plain).from_frames(spark, plain.tables(), distinct=True)
    for report in (reports.top_sellers, reports.category_performance, reports.city_revenue,
                   reports.customer_ltv_tiers, reports.stockout_risk):
        assert as_tuples(report(plain)) == as_tuples(report(declared)), report.__name__
