"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that its predecessor kept. All but the last
return documents with the columns they came with. ``run`` writes every stage's
result to the shared work folder and reads it again, so no stage is computed
twice and a lost executor costs one stage's tasks at most.

The stages set how many rows the session hands a Python worker at a time, because
ten thousand texts, Spark's default, take much memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.decontaminate import find_passages
from souk.llm.frames import read_table
from souk.llm.line_dedup import dedupe_lines
from souk.llm.near_dedup import near_duplicates
from souk.llm.packing import pack_documents
from souk.llm.quality import fit_quality, score_quality
from souk.llm.queries import tokenizer_file
from souk.session import stored


#: Rows handed to a Python worker at a time.
TEXTS_AT_A_TIME = 1000


def _few_texts_at_a_time(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_AT_A_TIME))


def _other_columns(docs: DataFrame) -> Column:
    """All columns but the text, in one, so that none clashes with an operator's own."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model accepts; those without text go."""
    _few_texts_at_a_time(spark)
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    rows = docs.select(_other_columns(docs), "text")
    scored = score_quality(rows, model, host=F.col("row.source"), path=F.concat_ws("/", "row.source", "row.lang"))
    return scored.where("accepted").select(*[F.col(c if c == "text" else f"row.`{c}`") for c in docs.columns])


def without_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many of them share; ``n_chars`` follows the text."""
    _few_texts_at_a_time(spark)
    cleaned = dedupe_lines(docs.select(_other_columns(docs), "doc_id", "text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates, the one with the smallest id."""
    _few_texts_at_a_time(spark)
    copies = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which no benchmark item stands."""
    _few_texts_at_a_time(spark)
    leaks = find_passages(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's token pieces with their ids and their places in sequences of 1024 tokens."""
    _few_texts_at_a_time(spark)
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality", good_documents),
    ("lines", without_shared_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
