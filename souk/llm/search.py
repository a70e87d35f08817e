"""Exact top-k text search by BM25 over an inverted index in shards.

Documents are indexed where they are read: each task turns its documents into
shards of bounded size, each an inverted index of its own. How many documents
hold a term, how many there are and how long they are on average is summed over
all shards, so every shard scores alike.

Scoring is pruned as in block-max WAND. A shard's documents stand in blocks, those
with the same commonest word together. For each block and common term the largest
score is known. With the scores of a query's rare terms, which are few, that bounds
every score in the block, and a block that cannot reach the query's k-th best so
far is passed over. Documents that can be among the best within the rounding error
are scored again in double precision. The shards' best are merged; the result is
that of scoring every document with every word.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.words import hashed_words
from souk.session import fresh_folder, session_settings, stored

K1, B = 1.2, 0.75
#: A term is common in a shard if more than one in so many of its documents hold it.
COMMON = 32
#: Documents in a block.
BLOCK = 128
#: Scores that a shard holds at a time, and query terms that are sent at a time.
SCORES, SENT_TERMS = 2_000_000, 2_000_000

#: Shards are large, so one is read and handed to Python at a time, however many a file holds.
ONE_AT_A_TIME = {"spark.sql.parquet.columnarReaderBatchSize": "1", "spark.sql.execution.arrow.maxRecordsPerBatch": "1"}

_SHARD = {"ids": np.int64, "lengths": np.int32, "terms": np.int64, "ends": np.int64, "docs": np.int32, "times": np.int32}


def build_index(docs: DataFrame, shard_words: int = 2_000_000, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row per shard of about ``shard_words`` words: packed arrays of document
    ``ids`` and ``lengths``, sorted ``terms`` with the ``ends`` of their postings,
    and the postings' ``docs`` and ``times`` (occurrences).

    Terms are hashed words (A-Z lower-cased). Documents need integer ids; rows
    with a null id or text are left out, other columns are ignored.
    """
    def shard(ids: list[int], found: list[np.ndarray]) -> pd.DataFrame:
        each = [np.unique(words, return_counts=True) for words in found]
        alike = np.argsort([x[times.argmax()] if len(x) else 0 for x, times in each], kind="stable")
        ids, found, each = ([x[i] for i in alike] for x in (ids, found, each))
        terms = np.concatenate([terms for terms, _ in each]).view(np.int64)
        order = np.argsort(terms, kind="stable")
        terms, first = np.unique(terms[order], return_index=True)
        arrays = {"ids": ids, "lengths": [len(words) for words in found], "terms": terms,
                  "ends": np.append(first[1:], len(order)) if len(terms) else [],
                  "docs": np.repeat(np.arange(len(ids)), [len(x) for x, _ in each])[order],
                  "times": np.concatenate([times for _, times in each])[order]}
        return pd.DataFrame({name: [np.asarray(arrays[name], kind).tobytes()] for name, kind in _SHARD.items()})

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids: list[int] = []
        found: list[np.ndarray] = []
        size = 0
        for batch in batches:
            for doc, words in zip(batch["id"], hashed_words(batch["text"]), strict=True):
                ids.append(doc)
                found.append(words.copy())
                size += len(words)
                if size >= shard_words:
                    yield shard(ids, found)
                    ids, found, size = [], [], 0
        if ids:
            yield shard(ids, found)

    rows = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
    return rows.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInPandas(
        index, ", ".join(f"{name} binary" for name in _SHARD))


def _arrays(row) -> dict[str, np.ndarray]:
    return {name: np.frombuffer(getattr(row, name), kind) for name, kind in _SHARD.items()}


def rounding(terms: int) -> float:
    """A factor that makes up for twice what rounding can change in a sum of so many terms."""
    return 1 - 2.4e-7 * (terms + 8)


class Shard:
    """A shard's documents with the score of each of their terms; ``idf`` is by term, 0 for those not asked for."""

    def __init__(self, arrays: dict[str, np.ndarray], idf: np.ndarray, mean: float):
        self.ids, self.docs, times = arrays["ids"], arrays["docs"], arrays["times"]
        self.begins = np.append(0, arrays["ends"])
        held = np.diff(self.begins)
        norm = K1 * (1 - B + B * arrays["lengths"] / mean)
        self.scores = np.repeat(idf, held) * (K1 + 1) * times / (times + norm[self.docs])

        # The same postings by document.
        order = np.argsort(self.docs, kind="stable")
        self.terms_of = np.repeat(np.arange(len(held), dtype=np.int32), held)[order]
        self.scores_of = self.scores[order]
        self.starts = np.searchsorted(self.docs[order], np.arange(len(self.ids) + 1))
        self.asked = np.zeros(len(held), bool)

        common = np.flatnonzero((held * COMMON > len(self.ids)) & (idf > 0))
        self.column = np.full(len(held), -1)
        self.column[common] = np.arange(len(common))
        self.blocks = []
        for first in range(0, len(self.ids), BLOCK):
            last = min(first + BLOCK, len(self.ids))
            part = slice(self.starts[first], self.starts[last])
            columns = self.column[self.terms_of[part]]
            doc = np.repeat(np.arange(last - first), np.diff(self.starts[first:last + 1]))
            scores = np.zeros((len(common), last - first), np.float32)
            scores[columns[columns >= 0], doc[columns >= 0]] = self.scores_of[part][columns >= 0]
            self.blocks.append((slice(first, last), scores))
        self.most = np.stack([scores.max(axis=1) for _, scores in self.blocks], axis=1)
        #: Blocks scored and passed over, summed over all queries.
        self.scored, self.passed = 0, 0

    def rough_scores(self, queries: list[np.ndarray], least: np.ndarray) -> Iterator[np.ndarray]:
        """Every document's score for each query, given as term numbers, in single precision.

        Scores in a block that cannot reach the query's ``least`` are left at 0.
        """
        size = max(1, SCORES // len(self.ids))
        for at in range(0, len(queries), size):
            some = queries[at:at + size]
            chosen = np.zeros((len(some), len(self.most)), np.float32)
            scores = np.zeros((len(some), len(self.ids)), np.float32)
            for row, out, terms in zip(chosen, scores, some, strict=True):
                columns = self.column[terms]
                row[columns[columns >= 0]] = 1
                rare = terms[columns < 0]
                first, held = self.begins[rare], self.begins[rare + 1] - self.begins[rare]
                places = np.repeat(first - np.cumsum(held) + held, held) + np.arange(held.sum())
                out[:] = np.bincount(self.docs[places], self.scores[places], len(self.ids))
            bounds = chosen @ self.most + np.maximum.reduceat(scores, np.arange(0, len(self.ids), BLOCK), axis=1)
            for (docs, common), bound in zip(self.blocks, bounds.T, strict=True):
                hopeful = bound >= least[at:at + size]
                scores[hopeful, docs] += chosen[hopeful] @ common
                scores[~hopeful, docs] = 0
                self.scored += int(hopeful.sum())
                self.passed += int((~hopeful).sum())
            yield from scores

    def add_best(self, terms: np.ndarray, rough: np.ndarray, k: int,
                 best: list[tuple[float, int]]) -> list[tuple[float, int]]:
        """``best``, a query's ``(score, -id)`` so far, with this shard's documents: the ``k`` largest."""
        slack = rounding(len(terms))
        least = min(best)[0] * slack if len(best) == k else 0.0
        there = np.flatnonzero((rough >= least) & (rough > 0))
        if len(there) > k:
            there = there[rough[there] >= np.partition(rough[there], -k)[-k] * slack]
        self.asked[terms] = True
        found = []
        for doc in there.tolist():
            part = slice(self.starts[doc], self.starts[doc + 1])
            found.append((float(self.scores_of[part][self.asked[self.terms_of[part]]].sum()), -int(self.ids[doc])))
        self.asked[terms] = False
        return heapq.nlargest(k, best + found)


def query_terms(queries: DataFrame, index: DataFrame, n_docs: int, max_terms: int | None) -> DataFrame:
    """Per ``query``: its ``terms`` with their inverse document frequencies ``idf``.

    All of them, or with ``max_terms`` so many at most: those with the largest
    occurrences times ``idf``, chosen over the query's whole text.
    """
    def held(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield pd.DataFrame({"term": np.frombuffer(row.terms, np.int64),
                                    "n": np.diff(np.frombuffer(row.ends, np.int64), prepend=0)})

    def asked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for query, words in zip(batch["query"], hashed_words(batch["text"]), strict=True):
                terms, times = np.unique(words, return_counts=True)
                yield pd.DataFrame({"query": query, "term": terms.view(np.int64), "times": times})

    with session_settings(index.sparkSession, ONE_AT_A_TIME):
        frequency = stored(index.select("terms", "ends").mapInPandas(held, "term long, n long").groupBy("term").agg(
            F.sum("n").alias("n")), "frequencies")
    idf = F.log(1 + (n_docs - F.col("n") + 0.5) / (F.col("n") + 0.5))
    terms = queries.mapInPandas(asked, "query long, term long, times long").join(frequency, "term").select(
        "query", "term", "times", idf.alias("idf"))
    if max_terms is not None:
        order = Window.partitionBy("query").orderBy(F.desc(F.col("times") * F.col("idf")), "term")
        terms = terms.withColumn("place", F.row_number().over(order)).where(F.col("place") <= max_terms)
    return terms.groupBy("query").agg(F.collect_list(F.struct("term", "idf")).alias("terms"))


def search(index: DataFrame, queries: DataFrame, k: int = 10, max_terms: int | None = None,
           block_queries: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``k`` best documents of every query: ``query_id``, ``rank``, ``doc_id`` and ``score``.

    A query's distinct words all count, unless ``max_terms`` limits them to the
    most telling ones.

    Documents without a term of the query are no result, so a query may have
    fewer than ``k``; one that is null, empty or unknown to the index has none.
    Equal scores rank by the smaller id. ``index`` comes from ``build_index`` and
    is read several times, so store it first. A query document that is in the
    index finds itself. Query ids are integers and should not repeat.

    Queries are sent to all shards in blocks of about ``block_queries``, fewer if
    they are long; each block is one pass over the index, written before the next is sent.
    """
    spark = index.sparkSession

    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = [np.frombuffer(x, np.int32) for x in batch["lengths"]]
            yield pd.DataFrame({"docs": [len(x) for x in lengths], "words": [x.sum(dtype=int) for x in lengths]})

    total = index.select("lengths").mapInPandas(sizes, "docs long, words long").agg(
        F.sum("docs").alias("docs"), F.sum("words").alias("words")).first()
    n_docs, mean = total["docs"] or 0, max(1.0, (total["words"] or 0) / (total["docs"] or 1))
    texts = queries.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("query"), F.col(text_col).alias("text"))
    wanted = stored(query_terms(texts, index, n_docs, max_terms), "queries")
    asked = wanted.agg(F.count("*").alias("queries"), F.sum(F.size("terms")).alias("terms")).first()
    blocks = max(1, -(-asked["queries"] // block_queries), -(-(asked["terms"] or 0) // SENT_TERMS))

    folder = fresh_folder(spark, "hits")
    for block in range(blocks):
        part = wanted.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).select(
            "query", F.col("terms.term").alias("term"), F.col("terms.idf").alias("idf")).toArrow().combine_chunks()
        each = [part["term"].combine_chunks().flatten(), part["idf"].combine_chunks().flatten()]
        terms, first, number = np.unique(each[0].to_numpy(), return_index=True, return_inverse=True)
        sent = spark.sparkContext.broadcast((
            part["query"].to_numpy(), np.cumsum(pc.list_value_length(part["term"]).to_numpy())[:-1],
            number.astype(np.int32), terms, each[1].to_numpy()[first]))

        def best(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            names, cuts, number, terms, idf = sent.value
            heaps: dict[int, list[tuple[float, int]]] = {}
            for batch in batches:
                for row in batch.itertuples():
                    arrays = _arrays(row)
                    if not len(arrays["terms"]) or not len(names):
                        continue
                    place = np.minimum(np.searchsorted(arrays["terms"], terms), len(arrays["terms"]) - 1)
                    there = arrays["terms"][place] == terms
                    weights = np.zeros(len(arrays["terms"]))
                    weights[place[there]] = idf[there]
                    shard = Shard(arrays, weights, mean)
                    queries = [place[x[there[x]]] for x in np.split(number, cuts)]
                    least = np.array([min(heaps[query])[0] * rounding(len(terms)) if len(heaps.get(query, ())) == k else 0.0
                                      for query, terms in enumerate(queries)])
                    for query, rough in enumerate(shard.rough_scores(queries, least)):
                        heaps[query] = shard.add_best(queries[query], rough, k, heaps.get(query, []))
            hits = [(int(names[query]), [{"score": score, "id": -doc} for score, doc in heap])
                    for query, heap in heaps.items()]
            yield pd.DataFrame(hits, columns=["query", "hits"])

        with session_settings(spark, ONE_AT_A_TIME):
            index.mapInPandas(best, "query long, hits array<struct<score: double, id: long>>").write.mode(
                "append").parquet(folder)
        sent.destroy()

    hits = spark.read.parquet(folder)
    # One row per query and task; each holds at most k documents.
    ordered = F.array_sort(F.flatten(F.collect_list("hits")), lambda a, b: F.when(
        (a["score"] > b["score"]) | ((a["score"] == b["score"]) & (a["id"] < b["id"])), -1).when(
        (a["score"] == b["score"]) & (a["id"] == b["id"]), 0).otherwise(1))
    return hits.groupBy("query").agg(F.slice(ordered, 1, k).alias("hits")).select(
        F.col("query").alias("query_id"), F.posexplode("hits").alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.id").alias("doc_id"), F.col("hit.score").alias("score"))
