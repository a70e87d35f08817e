"""A lookup join that stays balanced when a few keys hold most of the rows.

A shuffle join sends every row of a key to one task. When the lookup side
knows how many rows of the big side carry each key (as a value-count table
does), the heavy keys are known in advance and there can only be a bounded
number of them: at most ``parts`` keys can each hold more than
``1 / parts`` of the rows. Those are broadcast; the rows that carry them are
spread over the cluster by a salt so they never meet in one task, and the
remaining keys go through an ordinary shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SALT_RANGE = 1 << 16


def weighted_lookup_join(big: DataFrame, lookup: DataFrame, key: str, weight: str,
                         total: str, payload: Sequence[str], spread: Sequence[str],
                         parts: int | None = None) -> DataFrame:
    """Left-join ``payload`` columns of ``lookup`` (few rows per ``key``) onto ``big``.

    ``weight`` is the number of ``big`` rows holding the key and ``total`` the
    number of all ``big`` rows; ``spread`` columns of ``big`` vary within a
    heavy key and are hashed to salt it. Rows without a key match nothing and
    are salted too.
    """
    spark = big.sparkSession
    p = parts or max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    heavy: Column = F.col(weight) * F.lit(p) > F.col(total)

    hot = lookup.where(heavy).select(
        F.col(key).alias("_hot_key"), F.lit(True).alias("_is_hot"),
        *[F.col(c).alias(f"_hot_{c}") for c in payload])
    # Equal values of different types have different hashes.
    like_big = F.col(key).try_cast(big.schema[key].dataType)
    cold = lookup.where(~heavy).select(
        F.col(key).alias("_cold_key"), F.xxhash64(like_big, F.lit(0).cast("long")).alias("_cold_place"),
        *[F.col(c).alias(f"_cold_{c}") for c in payload])

    # At most ``p`` rows can be heavy, so this broadcast has a proven bound.
    tagged = big.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left")
    salt = F.when(F.col("_is_hot").isNotNull() | F.col(key).isNull(),
                  1 + F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.lit(_SALT_RANGE))
                  ).otherwise(F.lit(0)).cast("long")
    tagged = tagged.withColumn("_salt", salt)
    # Key and salt are hashed together: a plain salt is constant on the lookup side, so
    # the optimizer would shuffle by the key alone and bring a heavy key's rows together.
    joined = tagged.join(
        cold,
        (F.col(key) == F.col("_cold_key")) & (F.xxhash64(key, "_salt") == F.col("_cold_place")),
        "left")
    out = joined.select(
        *big.columns,
        *[F.coalesce(F.col(f"_hot_{c}"), F.col(f"_cold_{c}")).alias(c) for c in payload])
    return out


def skew_safe_lookup(big: DataFrame, lookup: DataFrame, key: str, payload: Sequence[str],
                     spread: Sequence[str], how: str = "inner", parts: int | None = None,
                     weights_from: DataFrame | None = None) -> DataFrame:
    """Join ``payload`` columns of ``lookup`` (few rows per ``key``; every
    matching row is joined) onto ``big``.

    The rows per key are counted first (one pass over the key column,
    combined map-side); keys holding more than ``1 / parts`` of the rows then
    take the broadcast-and-salt path of ``weighted_lookup_join``. The counts
    only decide balance, never the result, so ``weights_from`` may give a
    cheaper source of the key column (such as the table before
    de-duplication). ``how`` is ``inner`` (rows without a lookup row are
    dropped) or ``left``.
    """
    source = weights_from if weights_from is not None else big
    counts = source.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.sum("_rows")).first()[0] or 0
    weighted = lookup.select(key, *payload).withColumn("_found", F.lit(True)).join(
        counts, key, "left").select(
        key, *payload, "_found",
        F.coalesce(F.col("_rows"), F.lit(0)).alias("_rows"),
        F.lit(total).alias("_total"))
    joined = weighted_lookup_join(big, weighted, key=key, weight="_rows", total="_total",
                                  payload=[*payload, "_found"], spread=spread, parts=parts)
    if how == "inner":
        joined = joined.where(F.col("_found").isNotNull())
    elif how != "left":
        raise ValueError(f"unsupported join type {how!r}")
    return joined.drop("_found")
