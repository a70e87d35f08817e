"""Exact global ranks without a single-partition window.

``Window.orderBy(x)`` with no partition moves every row into one task. The
rank of a value only needs the number of rows with a smaller value, so the
work is split:

1. collapse the input to one row per distinct value with its multiplicity
   (map-side partial aggregation, so a value held by a third of all rows
   costs nothing extra);
2. put the distinct values into ordered buckets whose boundaries come from an
   approximate quantile pass (boundaries only affect balance, never the
   answer, because bucketing is monotone in the value);
3. rank inside each bucket with an ordinary partitioned window;
4. add each bucket's offset, a running total over the small table of bucket
   sizes, which is at most one row per bucket and therefore broadcast.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.session import checkpointed


def _bucket_count(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def value_ranks(df: DataFrame, value: str, buckets: int | None = None) -> DataFrame:
    """One row per distinct non-null ``value``: ``rows``, ``rows_below`` and ``total_rows``.

    ``rows`` is how many input rows hold the value, ``rows_below`` how many
    hold a strictly smaller one, and ``total_rows`` the number of input rows
    with a non-null value.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("rows"))
    # The distinct values are read twice (quantiles, then ranks); keep one
    # written copy in the shared work folder instead of recomputing them.
    counts = checkpointed(counts)

    n_buckets = buckets or _bucket_count(df)
    as_double = F.col(value).cast(T.DoubleType())
    keyed = counts.withColumn("_v", as_double)
    splits = [float("-inf")]
    if n_buckets > 1:
        probs = [i / n_buckets for i in range(1, n_buckets)]
        cuts = keyed.approxQuantile("_v", probs, 0.5 / n_buckets)
        splits += sorted({c for c in cuts if c == c})
    splits.append(float("inf"))
    if len(splits) < 3:
        keyed = keyed.withColumn("_bucket", F.lit(0.0))
    else:
        keyed = Bucketizer(splits=splits, inputCol="_v", outputCol="_bucket",
                           handleInvalid="keep").transform(keyed)

    in_bucket = Window.partitionBy("_bucket").orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1)
    local = keyed.withColumn(
        "_below_in_bucket", F.coalesce(F.sum("rows").over(in_bucket), F.lit(0)))

    sizes = local.groupBy("_bucket").agg(F.sum("rows").alias("_size"))
    # One row per bucket: small by construction, so a global window is cheap.
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    offsets = sizes.select(
        "_bucket",
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_size").over(everything).alias("total_rows"),
    )
    ranked = local.join(F.broadcast(offsets), "_bucket")
    return ranked.select(
        value,
        "rows",
        (F.col("_offset") + F.col("_below_in_bucket")).cast(T.LongType()).alias("rows_below"),
        F.col("total_rows").cast(T.LongType()).alias("total_rows"),
    )


def percent_rank_of(rows_below: str = "rows_below", total_rows: str = "total_rows"):
    """``(rows below) / (n - 1)``, or 0 when there is a single row, as a double."""
    n = F.col(total_rows)
    return F.when(n <= 1, F.lit(0.0)).otherwise(
        F.col(rows_below).cast(T.DoubleType()) / (n - 1).cast(T.DoubleType()))


def dense_value_ranks(df: DataFrame, value: str, descending: bool = False) -> DataFrame:
    """One row per distinct non-null ``value`` with ``rows``, ``rows_before``
    (rows whose value comes strictly earlier in the order) and
    ``values_before`` (distinct values strictly earlier).

    The same bucketed scheme as ``value_ranks``; ``descending`` orders larger
    values first.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(
        F.count(F.lit(1)).alias("rows"))
    counts = checkpointed(counts)
    key = F.col(value).cast(T.DoubleType())
    keyed = counts.withColumn("_v", -key if descending else key)
    n_buckets = _bucket_count(df)
    splits = [float("-inf")]
    if n_buckets > 1:
        cuts = keyed.approxQuantile("_v", [i / n_buckets for i in range(1, n_buckets)],
                                    0.5 / n_buckets)
        splits += sorted({c for c in cuts if c == c})
    splits.append(float("inf"))
    if len(splits) < 3:
        keyed = keyed.withColumn("_bucket", F.lit(0.0))
    else:
        keyed = Bucketizer(splits=splits, inputCol="_v", outputCol="_bucket",
                           handleInvalid="keep").transform(keyed)
    order = F.col(value).desc() if descending else F.col(value).asc()
    in_bucket = Window.partitionBy("_bucket").orderBy(order)
    before = in_bucket.rowsBetween(Window.unboundedPreceding, -1)
    local = keyed.select(
        value, "rows", "_bucket",
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_rows_in"),
        (F.row_number().over(in_bucket) - 1).alias("_values_in"),
    )
    sizes = local.groupBy("_bucket").agg(
        F.sum("rows").alias("_size"), F.count(F.lit(1)).alias("_distinct"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_bucket",
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_rows_off"),
        F.coalesce(F.sum("_distinct").over(earlier), F.lit(0)).alias("_values_off"),
    )
    return local.join(F.broadcast(offsets), "_bucket").select(
        value,
        "rows",
        (F.col("_rows_off") + F.col("_rows_in")).cast(T.LongType()).alias("rows_before"),
        (F.col("_values_off") + F.col("_values_in")).cast(T.LongType()).alias("values_before"),
    )


def row_numbers(df: DataFrame, order: list, name: str = "row_number",
                dtype: T.DataType = T.IntegerType()) -> DataFrame:
    """Number the rows 1..n in ``order`` (which must be a total order).

    Rows are range-partitioned on the full ordering, so even a value shared by
    a third of the rows is split across tasks by the tie-breaking columns.
    Each range is numbered locally and shifted by the sizes of the ranges
    before it, a table of at most one row per partition.
    """
    parts = _bucket_count(df)
    ranged = df.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id())
    ranged = checkpointed(ranged)
    local = ranged.withColumn(
        "_local_n", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_off"))
    out = local.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.col("_off") + F.col("_local_n")).cast(dtype)).drop(
        "_part", "_local_n", "_off")
