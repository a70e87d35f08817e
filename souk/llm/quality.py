"""Document quality from a document's own text and from the site it came from.

A logistic model of a few text measures gives each document's own evidence. How
good the documents of a host, and of a path on it, usually are is estimated by
hierarchical empirical Bayes: a path's rate of good documents is drawn towards
its host's rate, and a host's towards the rate of all documents, the more so the
fewer documents it has. A document's posterior joins both.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.llm.words import hashed_words
from souk.operators.skew import weighted_lookup_join
from souk.session import stored

#: Sites up to this number are broadcast to their documents; more are joined by shuffle.
BROADCAST_SITES = 500_000
MEASURES = ("words", "distinct", "commonest", "repeats", "symbols", "capitals", "digits", "word_length")


def measures(texts: pd.Series) -> np.ndarray:
    """A row of ``MEASURES`` per text; zeros for a null or blank one."""
    out = np.zeros((len(texts), len(MEASURES)))
    for row, text, words in zip(out, texts, hashed_words(texts), strict=True):
        if not len(words):
            continue
        counts = np.unique(words, return_counts=True)[1]
        raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        kinds = np.bincount(raw, minlength=256)
        capital, small = kinds[65:91].sum(), kinds[97:123].sum()
        blanks, digits = kinds[9:14].sum() + kinds[32], kinds[48:58].sum()
        plain = kinds[44] + kinds[46]  # commas and full stops
        other = kinds[:128].sum() - capital - small - blanks - digits - plain
        row[:] = (np.log1p(len(words)), np.log(len(counts)) / np.log(len(words) + 1),
                  counts.max() / (len(words) + 10), (words[1:] == words[:-1]).sum() / len(words),
                  min(1.0, other / len(words)), capital / (capital + small + 1),
                  digits / len(raw), min(3.0, np.log(len(raw) / len(words))))
    return out


@dataclass(frozen=True)
class QualityModel:
    """Weights of the text measures, and the log odds of a good document among those fitted on."""

    weights: tuple[float, ...]
    intercept: float
    base: float

    def evidence(self, text: Column) -> Column:
        """The log of how much likelier a text is among good documents than among others."""
        weights, shift = np.array(self.weights), self.intercept - self.base

        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            return pd.Series(measures(texts) @ weights + shift)

        return score(text)


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit the text model on the labelled documents, or on about ``max_rows`` of them if there are more.

    The sample is drawn by a hash of the id. Labels other than 0 and 1 are
    ignored. Without labels of both values every text's evidence is 0.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    share = min(1.0, max_rows / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series(list(measures(texts)))

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(known, "id").select(
        "label", array_to_vector(measured("text")).alias("features")).persist()
    try:
        good = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
        if len(good) < 2:
            return QualityModel((0.0,) * len(MEASURES), 0.0, 0.0)
        model = LogisticRegression(regParam=0.001, maxIter=50).fit(rows)
    finally:
        rows.unpersist()
    return QualityModel(tuple(model.coefficients.toArray().tolist()), model.intercept,
                        float(np.log(good[1.0] / good[0.0])))


def _drawn(good: Column, n: Column, towards: Column, strength: Column | float) -> Column:
    return (good + towards * strength) / (n + strength)


def site_rates(scored: DataFrame, keys: list[str]) -> DataFrame:
    """The posterior rate of good documents per path; one row per value of ``keys`` (host, path).

    ``scored`` has the keys and ``good``, each document's own probability. The
    weight of a prior, in documents, is estimated from how far rates spread
    between hosts, and between the paths of a host, beyond chance (by moments).
    """
    host = keys[0]
    paths = stored(scored.groupBy(*keys).agg(F.count("*").alias("n"), F.sum("good").alias("good")), "sites")
    hosts = paths.groupBy(host).agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))

    total = hosts.agg(F.sum("host_n").alias("n"), F.sum("host_good").alias("good")).first()
    rate = min(max((total["good"] or 0.0) / (total["n"] or 1), 1e-6), 1 - 1e-6)

    def strength(groups: DataFrame, n: str, good: str, mean: Column) -> float:
        spread = groups.where(F.col(n) > 1).agg(
            F.sum(F.col(n) * (F.col(good) / F.col(n) - mean) ** 2).alias("between"),
            F.count("*").alias("groups"), F.sum(n).alias("n")).first()
        if not spread["groups"]:
            return 100.0
        chance = rate * (1 - rate)
        beyond = max((spread["between"] - chance * spread["groups"]) / spread["n"], chance / 1000)
        return max(1.0, chance / beyond - 1)

    host_strength = strength(hosts, "host_n", "host_good", F.lit(rate))
    hosts = hosts.withColumn("host_rate", _drawn(F.col("host_good"), F.col("host_n"), F.lit(rate), host_strength))
    joined = paths.join(hosts.select(F.col(host).alias("_host"), "host_rate"),
                        F.col(host).eqNullSafe(F.col("_host"))).drop("_host")
    path_strength = strength(joined, "n", "good", F.col("host_rate"))
    return joined.select(*keys, "n", F.lit(total["n"] or 0).alias("total"), "host_rate",
                         _drawn(F.col("good"), F.col("n"), F.col("host_rate"), path_strength).alias("path_rate"))


def score_quality(docs: DataFrame, model: QualityModel, host: Column, path: Column,
                  text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` with ``evidence``, ``site_rate``, ``quality`` (the posterior
    probability of a good document) and ``accepted`` (at least ``threshold``).

    A null host or path is a site of its own. A null or blank text has no
    quality to keep: its ``quality`` is 0 and it is not accepted. Columns of
    ``docs`` named like the new ones are replaced. Sites are summed map-side and
    brought back to their documents by broadcast, or by shuffle if they are many.
    """
    def chance(log_odds: Column) -> Column:
        return 1 / (1 + F.exp(-log_odds))

    key = F.xxhash64(F.coalesce(host.cast("string"), F.lit("")), host.isNull(),
                     F.coalesce(path.cast("string"), F.lit("")), path.isNull())
    evidence = model.evidence(F.col(text_col))
    scored = docs.select(host.alias("host"), key.alias("site"), chance(evidence + model.base).alias("good"))
    rates = stored(site_rates(scored, ["host", "site"]), "site-rates")
    rows = docs.select(F.struct("*").alias("row"), key.alias("site"))
    if rates.count() <= BROADCAST_SITES:
        placed = rows.join(F.broadcast(rates.select("site", "path_rate")), "site", "left")
    else:
        placed = weighted_lookup_join(rows.withColumn("salt", F.xxhash64(f"row.`{text_col}`")), rates, key="site",
                                      weight="n", total="total", payload=["path_rate"], spread=["salt"])
    text = F.col(f"row.`{text_col}`")
    prior = F.log(F.col("path_rate") / (1 - F.col("path_rate")))
    blank = ~F.coalesce(text, F.lit("")).rlike(r"\S")
    new = ("evidence", "site_rate", "quality", "accepted")
    return placed.withColumn("evidence", model.evidence(text)).withColumn(
        "quality", F.when(blank, 0.0).otherwise(chance(F.col("evidence") + prior))).select(
        *[F.col(f"row.`{c}`") for c in docs.columns if c not in new],
        "evidence", F.col("path_rate").alias("site_rate"), "quality",
        (F.col("quality") >= threshold).alias("accepted"))
