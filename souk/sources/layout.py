"""Storage layouts that make the dashboard filters read little.

Orders are stored partitioned by status and payment method, and sorted by
day inside each partition, so a filter on status, payment and a day range
opens only the matching folders and skips row groups outside the range by
their min/max statistics. Customers are range-clustered by city, so each
file covers a narrow, sorted range of cities.

Both layouts range-partition on the clustering columns plus the row's id:
a city or status holding a third of all rows is then spread over several
files rather than landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.functions.columns import folded
from souk.sources.schemas import SCHEMAS

# Stored instead of an empty string in a partition folder name, where Spark
# would otherwise read it back as null.
EMPTY_MARK = "__empty__"


def _parts(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def _mark_empty(c: str):
    return F.when(F.col(c) == "", F.lit(EMPTY_MARK)).otherwise(F.col(c)).alias(c)


def _unmark_empty(c: str):
    return F.when(F.col(c) == EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c)


def orders_for_layout(orders: DataFrame, distinct: bool = False) -> DataFrame:
    """Distinct orders with normalised status and payment and an order_day column.

    ``distinct=True`` declares that no row repeats, here and below.
    """
    return (orders if distinct else orders.distinct()).select(
        "order_id", "customer_id", "order_date",
        folded("order_status").alias("order_status"),
        folded("payment_method").alias("payment_method"),
        "total_amount",
        F.to_date("order_date").alias("order_day"))


def write_orders_layout(orders: DataFrame, path: str, distinct: bool = False) -> None:
    """Write the orders layout at ``path``."""
    prepared = orders_for_layout(orders, distinct).select(
        "order_id", "customer_id", "order_date", _mark_empty("order_status"),
        _mark_empty("payment_method"), "total_amount", "order_day")
    clustered = prepared.repartitionByRange(
        _parts(prepared), "order_status", "payment_method", "order_day", "order_id"
    ).sortWithinPartitions("order_status", "payment_method", "order_day", "order_id")
    clustered.write.mode("error").partitionBy("order_status", "payment_method").parquet(path)


def read_orders_layout(spark: SparkSession, path: str) -> DataFrame:
    """Read the orders layout back with its declared columns."""
    schema = T.StructType([
        *SCHEMAS["shop_orders"].fields, T.StructField("order_day", T.DateType())])
    df = spark.read.schema(schema).parquet(path)
    return df.select(
        "order_id", "customer_id", "order_date", _unmark_empty("order_status"),
        _unmark_empty("payment_method"), "total_amount", "order_day")


def layout_orders(orders: DataFrame, path: str) -> DataFrame:
    """Write the orders layout at ``path`` and return it read back."""
    write_orders_layout(orders, path)
    return read_orders_layout(orders.sparkSession, path)


def write_customers_layout(customers: DataFrame, path: str, distinct: bool = False) -> None:
    """Write customers clustered and sorted by city exactly as stored."""
    rows = customers if distinct else customers.distinct()
    clustered = rows.repartitionByRange(
        _parts(rows), F.col("city").asc_nulls_first(), "customer_id"
    ).sortWithinPartitions(F.col("city").asc_nulls_first(), "customer_id")
    clustered.write.mode("error").parquet(path)


def read_customers_layout(spark: SparkSession, path: str) -> DataFrame:
    """Read the customers layout back with its declared columns."""
    return spark.read.schema(SCHEMAS["customers"]).parquet(path)


def layout_customers(customers: DataFrame, path: str) -> DataFrame:
    """Write the customers layout at ``path`` and return it read back."""
    write_customers_layout(customers, path)
    return read_customers_layout(customers.sparkSession, path)
