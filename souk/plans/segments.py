"""Customer segments by recency, frequency and monetary value.

Every customer gets RFM features from its delivered orders; the features
are log-scaled (a negative amount like the positive one, with its sign) and
standardised, and k-means (Spark ML, distributed
Lloyd iterations with k-means|| initialisation) groups them until the
centres move less than the tolerance. Segments are numbered by their mean
monetary value, smallest first, so segment ids are stable across runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.functions.columns import money_zero, status_is
from souk.plans.reports import DEC22
from souk.session import checkpointed
from souk.sources.store import Store


def rfm_features(store: Store, as_of: str | dt.date = "2026-07-01",
                 status: str = "delivered") -> DataFrame:
    """RFM of every distinct customer id: customers without delivered orders
    get frequency 0, monetary 0.00 and a recency counted from signup."""
    end = F.lit(str(as_of)).cast(T.DateType())
    delivered = store.rows("shop_orders").where(
        status_is("order_status", status) & F.col("order_date").isNotNull()
        & F.col("customer_id").isNotNull())
    per_customer = delivered.groupBy("customer_id").agg(
        F.to_date(F.max("order_date")).alias("_last"),
        F.countDistinct("order_id").alias("_frequency"),
        F.sum("total_amount").alias("_monetary"))
    customers = store.raw("customers").where(F.col("customer_id").isNotNull()).groupBy(
        "customer_id").agg(F.min("signup_date").alias("_signup"))
    joined = customers.join(per_customer, "customer_id", "left")
    since = F.coalesce(F.col("_last"), F.col("_signup"), end)
    return joined.select(
        "customer_id",
        F.greatest(F.datediff(end, since), F.lit(0)).cast(T.IntegerType()).alias("recency_days"),
        F.coalesce("_frequency", F.lit(0)).cast(T.LongType()).alias("frequency"),
        F.coalesce("_monetary", money_zero()).cast(DEC22).alias("monetary"))


def customer_segments_kmeans(store: Store, k: int = 4, seed: int = 42, max_iter: int = 50,
                             tol: float = 1e-4) -> DataFrame:
    """Assign every customer to one of ``k`` RFM segments.

    Columns: customer_id, segment, recency_days, frequency, monetary.
    """
    features = rfm_features(store)
    features = checkpointed(features)
    money = F.col("monetary").cast(T.DoubleType())
    prepared = features.select(
        "*",
        F.log1p(F.col("recency_days").cast(T.DoubleType())).alias("_r"),
        F.log1p(F.col("frequency").cast(T.DoubleType())).alias("_f"),
        (F.signum(money) * F.log1p(F.abs(money))).alias("_m"))
    vectors = VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw").transform(prepared)
    scaler = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True)
    scaled = scaler.fit(vectors).transform(vectors)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="_x",
                   predictionCol="_cluster").fit(scaled)
    clustered = model.transform(scaled)
    # At most k rows: number the clusters by mean monetary value.
    order = clustered.groupBy("_cluster").agg(F.avg("monetary").alias("_mean")).select(
        "_cluster", (F.row_number().over(Window.orderBy("_mean", "_cluster")) - 1)
        .cast(T.IntegerType()).alias("segment"))
    return clustered.join(F.broadcast(order), "_cluster").select(
        "customer_id", "segment", "recency_days", "frequency", "monetary")
