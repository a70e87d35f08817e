"""One job per operator: ``(spark, folder)`` with the tables' Parquet files in ``folder``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.decontaminate import find_passages
from souk.llm.frames import read_table
from souk.llm.language import fit_languages, predict_languages
from souk.llm.language_model import fit_language_model, score_texts
from souk.llm.licenses import find_licenses
from souk.llm.line_dedup import dedupe_lines
from souk.llm.near_dedup import near_duplicates
from souk.llm.packing import pack_documents
from souk.llm.quality import fit_quality, score_quality
from souk.llm.search import build_index, search
from souk.llm.secret_scan import scan_secrets
from souk.llm.span_dedup import dedupe_spans
from souk.session import stored


def tokenizer_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that repeat an earlier one."""
    return dedupe_spans(read_table(spark, folder, "documents")).select(
        "doc_id", "n_sentences", "n_removed", "text")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents nearest to every twentieth document, by all of its words."""
    docs = read_table(spark, folder, "documents")
    return search(stored(build_index(docs), "search-index"), docs.where(F.col("doc_id") % 20 == 0))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document: counts, a digest of the pattern spans, and all spans."""
    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_named")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of 1024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file(), with_ids=False).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, from its text and from its source."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    return score_quality(docs, model, host=F.col("source"), path=F.concat_ws("/", "source", "lang")).select(
        "doc_id", "evidence", "site_rate", "quality", "accepted")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_licenses(read_table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document. A fifth of the documents, by a checksum of
    the id, is held out from learning."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    model = fit_languages(docs.where("NOT held_out"))
    return predict_languages(docs, model).select("doc_id", "held_out", "lang_pred", "score", "lang_shares")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, on shingles of four words."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_size=4)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of a benchmark item in a document."""
    return find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines every document loses to line de-duplication, and a digest of the rest."""
    return dedupe_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document by a language model and by word counts alone.
    A seventh of the documents, by a checksum of the id, is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = read_table(spark, folder, "documents")
    model = fit_language_model(docs.where(~held_out))
    return score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(
        model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
