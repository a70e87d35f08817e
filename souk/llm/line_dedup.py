"""Dropping lines that many documents share.

Every document is split at line feeds. A line's key is the line without blanks
at its ends and with A-Z lower-cased. Keys of some length that enough documents
hold are boilerplate: all their lines go, except in the document with the
largest id among the holders. The other lines are joined again in their order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.operators.skew import weighted_lookup_join
from souk.session import stored

BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: str, min_chars: int) -> bytes | None:
    """The 128-bit hash of a line's key; None for a key under ``min_chars`` code points."""
    key = line.strip(BLANKS)
    if len(key) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key.encode("utf-8", "surrogatepass").lower())


def dedupe_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with shared lines dropped from ``text_col``, and the columns
    ``n_lines`` (before dropping) and ``n_dropped``.

    A null or empty text is one empty line and comes back empty. Each row counts
    as a document of its own, also when ids repeat; rows without an id keep all
    their lines and are not counted. Columns of ``docs`` named like the two new
    ones are replaced; all others are kept.

    Keys are collected once per document, so a line that fills one document is
    one row, and counted map-side. A key held by a large share of all documents
    is broadcast back instead of meeting all its holders in one task.
    """
    def held_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, keys = [], []
            for doc, text in zip(batch["id"], batch["text"], strict=True):
                own = {line_key(line, min_chars) for line in text.split("\n")} - {None}
                ids += [doc] * len(own)
                keys += own
            yield pd.DataFrame({"id": ids, "key": keys})

    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    held = stored(texts.mapInPandas(held_keys, f"id {id_type}, key binary"), "line-keys")
    shared = held.groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("last")).where(
        F.col("n") >= min_docs)
    found = weighted_lookup_join(
        held, shared.withColumn("total", F.lit(held.count())), key="key", weight="n",
        total="total", payload=["last"], spread=["id"])
    drops = found.where(F.col("id") < F.col("last")).groupBy("id").agg(
        F.collect_list("key").alias("keys"))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def without(text: pd.Series, keys: pd.Series) -> pd.DataFrame:
        out = []
        for whole, gone in zip(text, keys, strict=True):
            lines = (whole or "").split("\n")
            kept = lines
            if gone is not None:
                gone = set(gone)
                kept = [line for line in lines if line_key(line, min_chars) not in gone]
            out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    rows = docs.select(F.struct("*").alias("row")).join(
        drops, F.col(f"row.`{id_col}`") == F.col("id"), "left")
    edited = rows.select("row", without(F.col(f"row.`{text_col}`"), F.col("keys")).alias("new"))
    added = ("n_lines", "n_dropped")
    return edited.select(
        *[F.col("new.text").alias(c) if c == text_col else F.col(f"row.`{c}`")
          for c in docs.columns if c not in added],
        *[F.col(f"new.{c}") for c in added])
