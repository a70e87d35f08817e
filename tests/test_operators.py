"""The distributed ranking and skew operators against brute force.

Inputs are made up for the tests, with ties, nulls and one value held by
half of all rows so that the heavy-key paths run.
"""

import random

import pytest
from pyspark.sql import functions as F

from souk.operators.ranking import dense_value_ranks, row_numbers, value_ranks
from souk.operators.skew import skew_safe_lookup, weighted_lookup_join


def _values(n=2000, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        if i % 2 == 0:
            v = 0
        elif i % 17 == 0:
            v = None
        else:
            v = rng.randint(1, 300)
        rows.append((i, v))
    return rows


@pytest.fixture(scope="module")
def skewed(spark):
    return spark.createDataFrame(_values(), "id long, v long")


def test_value_ranks_count_rows_below(spark, skewed):
    got = {r.v: (r.rows, r.rows_below, r.total_rows) for r in value_ranks(skewed, "v").collect()}
    values = [v for _, v in _values() if v is not None]
    for v in set(values):
        below = sum(1 for x in values if x < v)
        assert got[v] == (values.count(v), below, len(values))


def test_dense_ranks_descending(spark, skewed):
    got = {r.v: (r.rows_before, r.values_before)
           for r in dense_value_ranks(skewed, "v", descending=True).collect()}
    values = [v for _, v in _values() if v is not None]
    distinct = sorted(set(values), reverse=True)
    for v in distinct:
        assert got[v] == (sum(1 for x in values if x > v), distinct.index(v))


def test_row_numbers_follow_a_total_order(spark, skewed):
    numbered = row_numbers(skewed, [F.col("v").desc_nulls_last(), F.col("id")])
    got = [r.id for r in numbered.orderBy("row_number").collect()]
    want = [i for i, _ in sorted(_values(), key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))]
    assert got == want
    assert [r.row_number for r in numbered.orderBy("row_number").collect()] == \
        list(range(1, len(want) + 1))


def test_weighted_lookup_join_equals_plain_join(spark, skewed):
    lookup = skewed.where(F.col("v").isNotNull()).groupBy("v").agg(
        F.count(F.lit(1)).alias("rows")).withColumn("total", F.lit(2000)) \
        .withColumn("label", F.concat(F.lit("v"), F.col("v").cast("string")))
    heavy = lookup.where(F.col("rows") * 8 > F.col("total")).count()
    assert heavy == 1  # the value 0 holds half of the rows
    got = weighted_lookup_join(skewed, lookup, key="v", weight="rows", total="total",
                               payload=["label"], spread=["id"], parts=8)
    want = skewed.join(lookup.select("v", "label"), "v", "left").select("id", "v", "label")
    assert sorted(map(tuple, got.select("id", "v", "label").collect()), key=repr) == \
        sorted(map(tuple, want.collect()), key=repr)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_safe_lookup_equals_plain_join(spark, skewed, how):
    lookup = spark.createDataFrame([(v, f"label{v}") for v in range(0, 200)],
                                   "v long, label string")
    got = skew_safe_lookup(skewed, lookup, "v", ["label"], spread=["id"], how=how, parts=8)
    want = skewed.join(lookup, "v", how).select("id", "v", "label")
    assert sorted(map(tuple, got.select("id", "v", "label").collect()), key=repr) == \
        sorted(map(tuple, want.collect()), key=repr)


def test_heavy_and_missing_keys_are_spread_over_tasks(spark):
    """Half of the rows hold one key and a quarter none; no task may get more than a few times its share."""
    parts, n = 16, 40_000
    big = spark.range(n).select(
        "id", F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 4 == 1, F.col("id")).alias("k"))
    lookup = big.where("k IS NOT NULL").groupBy(F.col("k").cast("int").alias("k")).agg(
        F.count("*").alias("rows")).withColumn("total", F.lit(n)).withColumn("label", F.col("k") + 1)
    settings = {"spark.sql.shuffle.partitions": str(parts), "spark.sql.adaptive.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = weighted_lookup_join(big, lookup, key="k", weight="rows", total="total",
                                      payload=["label"], spread=["id"], parts=parts)
        rows = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        wrong = joined.where("NOT (label <=> k + 1)").count()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(rows) == n and wrong == 0
    assert max(rows) < 2 * n / parts
