"""Groups of near-duplicate documents, by an LSH forest over MinHash signatures.

A document is the set of its word shingles. Documents with equal sets are taken
together first. The rest is sorted several times, each time by another stretch
of their MinHash signatures. In each order, documents that share a prefix stand
together and those most alike stand closest, so a document's neighbours are its
candidates: any that share a short prefix where few do, only those with a longer
one where a region is dense. Candidates are confirmed on the full sets, the
likeliest first; pairs that are connected by then need no look. Documents that
are not connected with their neighbours by then look further along every order.
What is still apart from most of a region too large for that is compared with
all sets of such regions, so that no link hangs on where documents stand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.llm.frames import shuffle_parts
from souk.llm.words import hashed_words, shingles
from souk.operators.components import connected
from souk.operators.skew import weighted_lookup_join
from souk.session import stored

#: Signature values, and how many each sorted order takes as its first part and in all.
VALUES, PREFIX, DEPTH = 128, 4, 8
ORDERS = VALUES // PREFIX
#: A region, the sets that share an order's prefix, is dense if it has more.
DENSE = 5
#: Ids up to this number are broadcast to pick their documents; more are joined by shuffle.
BROADCAST_IDS = 500_000
#: Shingles of sets that are sent to all others at a time.
SENT_SHINGLES = 4_000_000

_rng = np.random.default_rng(20)
_FLIPS = _rng.integers(1 << 63, size=VALUES, dtype=np.uint64)
_FACTORS = _rng.integers(1 << 63, size=VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(items: np.ndarray) -> np.ndarray:
    """``VALUES`` MinHash values of a set, 16 bits each."""
    least = np.full(VALUES, np.iinfo(np.uint64).max)
    for at in range(0, len(items), 2048):
        part = (items[at:at + 2048, None] ^ _FLIPS) * _FACTORS
        np.minimum(least, part.min(axis=0), out=least)
    return (((least >> np.uint64(20)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(">u2")


def shingle_sets(docs: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """Per document: ``id``, ``n`` shingles, the ``same`` key of equal sets and its ``signature``."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, words in zip(batch["id"], hashed_words(batch["text"]), strict=True):
                items = shingles(words, size)
                rows.append((doc, len(items), xxhash.xxh3_128_digest(items) if len(items) else None,
                             signature(items).tobytes() if len(items) else None))
            yield pd.DataFrame(rows, columns=["id", "n", "same", "signature"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        read, f"id {id_type}, n long, same binary, signature binary")


def forest_rows(sets: DataFrame, *carried: str) -> DataFrame:
    """Each set's place in every order: ``way``, the shared ``prefix``, the ``rest`` and the ``id``.

    Columns named in ``carried`` come along.
    """
    kept = ["id", *carried]
    types = "".join(f", `{c}` {sets.schema[c].dataType.simpleString()}" for c in kept)

    def laid_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            values = np.frombuffer(b"".join(batch["signature"]), ">u2").reshape(-1, VALUES)
            values = np.hstack([values, values[:, :DEPTH - PREFIX]])
            for order in range(ORDERS):
                part = np.ascontiguousarray(values[:, order * PREFIX:order * PREFIX + DEPTH])
                prefix, rest = part.view(">i8").T
                yield pd.DataFrame({"way": order, "prefix": prefix.astype(np.int64),
                                    "rest": rest.astype(np.int64), **{c: batch[c] for c in kept}})

    return sets.select("signature", *kept).mapInPandas(laid_out, f"way int, prefix long, rest long{types}")


def neighbours(sets: DataFrame, reach: int, carried: tuple[str, ...] = (),
               fit: Callable[[pd.DataFrame, pd.DataFrame], np.ndarray] | None = None) -> DataFrame:
    """Distinct pairs ``a < b`` that stand within ``reach`` places in some order and share its prefix.

    With ``fit``, only pairs are given for which it is true; it takes both sides'
    rows with the columns ``carried``.
    """
    id_type = sets.schema["id"].dataType.simpleString()

    def close(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tail = None
        for batch in batches:
            rows = batch if tail is None else pd.concat([tail, batch], ignore_index=True)
            way, prefix, ids = (rows[c].to_numpy() for c in ("way", "prefix", "id"))
            fresh = 0 if tail is None else len(tail)
            for step in range(1, min(reach, len(rows) - 1) + 1):
                near = (way[step:] == way[:-step]) & (prefix[step:] == prefix[:-step])
                near[:max(0, fresh - step)] = False  # pairs within the tail are out already
                first = np.flatnonzero(near)
                if fit and len(first):
                    first = first[fit(rows.iloc[first], rows.iloc[first + step])]
                a, b = ids[first], ids[first + step]
                if len(a):
                    yield pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})
            tail = rows.iloc[-reach:]

    order = ["way", "prefix", "rest", "id"]
    rows = forest_rows(sets, *carried).repartitionByRange(
        shuffle_parts(sets.sparkSession), *order).sortWithinPartitions(*order)
    return rows.mapInPandas(close, f"a {id_type}, b {id_type}").where("a < b").distinct()


@F.pandas_udf(T.StructType().add("low", T.LongType()).add("high", T.LongType()))
def _bits(signatures: pd.Series) -> pd.DataFrame:
    """One bit of every signature value."""
    values = np.frombuffer(b"".join(signatures), ">u2").reshape(-1, VALUES)
    return pd.DataFrame(np.packbits(values & 1, axis=1).view(np.int64), columns=["low", "high"])


def distant_neighbours(sets: DataFrame, reach: int, similarity_percent: int) -> DataFrame:
    """Pairs of neighbours as far as ``reach`` places apart that differ in ``component`` and may be alike.

    Sizes too different, or bits that agree as rarely as those of similar sets do
    once in 10^5 times, rule a pair out on the spot.
    """
    agree = (1 + similarity_percent / 100) / 2
    most = VALUES * (1 - agree + 4.3 * (agree * (1 - agree) / VALUES) ** 0.5)

    def fit(one: pd.DataFrame, other: pd.DataFrame) -> np.ndarray:
        (group, n, low, high), (group2, n2, low2, high2) = (
            [x[c].to_numpy() for c in ("component", "n", "low", "high")] for x in (one, other))
        differ = np.bitwise_count(np.stack([low ^ low2, high ^ high2]).view(np.uint64)).sum(axis=0)
        return (group != group2) & (differ <= most) & (
            np.minimum(n, n2) * 100 >= np.maximum(n, n2) * similarity_percent)

    return neighbours(sets.withColumn("_bits", _bits("signature")).select("*", "_bits.*"), reach,
                      ("component", "n", "low", "high"), fit)


def _ends(pairs: DataFrame) -> DataFrame:
    """The distinct ids in ``pairs``, each column reduced before they meet."""
    return pairs.select(F.col("a").alias("id")).distinct().union(pairs.select("b").distinct()).distinct()


def centres(sets: DataFrame, close: DataFrame, pairs: DataFrame, limit: float) -> DataFrame:
    """Pairs of each set in a dense region with the region's centre.

    ``close`` are all pairs of neighbours, ``pairs`` the promising ones.

    In a region with more than ``DENSE`` sets, the copies of one original may each
    be alike to it only. The original is the set with the most and likeliest
    pairs; every other set of the region is paired with it.
    """
    strong = pairs.where(F.col("alike") >= limit).withColumn("above", F.col("alike") - limit)
    degree = strong.groupBy(F.col("a").alias("id")).agg(F.sum("above").alias("above")).union(
        strong.groupBy("b").agg(F.sum("above"))).groupBy("id").agg(F.sum("above").alias("degree"))
    rows = forest_rows(sets.join(_ends(close), "id", "left_semi"))
    rows = rows.join(degree, "id", "left").select("way", "prefix", "id", F.coalesce("degree", F.lit(0.0)).alias("degree"))
    dense = rows.groupBy("way", "prefix").agg(
        F.count("*").alias("n"), F.max(F.struct("degree", "id")).getField("id").alias("centre")).where(
        F.col("n") > DENSE).select("way", "prefix", "centre")
    return rows.join(dense, ["way", "prefix"]).where("id != centre").select(
        F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()


@F.pandas_udf(T.DoubleType())
def _agreement(one: pd.Series, other: pd.Series) -> pd.Series:
    a, b = (np.frombuffer(b"".join(x), ">u2").reshape(-1, VALUES) for x in (one, other))
    return pd.Series((a == b).mean(axis=1))


@F.pandas_udf(T.LongType())
def _common(one: pd.Series, other: pd.Series) -> pd.Series:
    return pd.Series([len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), True))
                      for a, b in zip(one, other, strict=True)], dtype="int64")


def _with_both(pairs: DataFrame, rows: DataFrame, columns: list[str]) -> DataFrame:
    """``pairs`` with the columns of ``rows`` for ``a`` (named ``a_...``) and ``b`` (``b_...``)."""
    for end in ("a", "b"):
        side = rows.select(F.col("id").alias(end), *[F.col(c).alias(f"{end}_{c}") for c in columns])
        pairs = pairs.join(side, end)
    return pairs


def confirmed_links(texts: DataFrame, pairs: DataFrame, shingle_size: int, similarity_percent: int,
                    likeliest_first: bool = True) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose full sets are as similar as asked.

    ``texts`` has ``id`` and ``text``. With ``likeliest_first``, each document's
    open pair with the largest ``alike`` is confirmed first. Where that connects
    documents, most of their other pairs need no look and are left out; once few
    fall away, all open pairs are confirmed.
    """
    ids = stored(_ends(pairs), "candidate-ids")
    n_ids = ids.count()
    chosen = F.broadcast(ids) if n_ids <= BROADCAST_IDS else ids

    def items(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingles(words, shingle_size) for words in hashed_words(batch["text"])]
            yield pd.DataFrame({"id": batch["id"], "n": [len(x) for x in found],
                                "items": [x.tobytes() for x in found]})

    id_type = texts.schema["id"].dataType.simpleString()
    sets = stored(texts.join(chosen, "id", "left_semi").mapInPandas(
        items, f"id {id_type}, n long, items binary"), "candidate-sets")

    def confirmed(some: DataFrame) -> DataFrame:
        both = _with_both(some.select("a", "b"), sets, ["n", "items"]).select(
            "a", "b", (F.col("a_n") + F.col("b_n")).alias("sizes"), _common("a_items", "b_items").alias("common"))
        return both.where(F.col("common") * 100 >= (F.col("sizes") - F.col("common")) * similarity_percent).select("a", "b")

    links, n_open, before = None, pairs.count(), float("inf")
    while True:
        last = not likeliest_first or n_open > before / 2 or n_open <= 2 * n_ids
        if last:
            tried = pairs
        else:
            ends = pairs.select(F.explode(F.array("a", "b")).alias("id"), F.struct("alike", "a", "b").alias("pair"))
            tried = stored(ends.groupBy("id").agg(F.max("pair").alias("pair")).select("pair.*").distinct(), "tried")
        new = stored(confirmed(tried), "confirmed")
        links = new if links is None else links.union(new)
        if last:
            return links
        groups = stored(connected(links), "groups")
        left = pairs.join(tried, ["a", "b"], "left_anti")
        for end in ("a", "b"):
            group = groups.select(F.col("id").alias(end), F.col("component").alias(f"{end}_group"))
            left = left.join(group, end, "left")
        left = left.where(F.coalesce("a_group", "a") != F.coalesce("b_group", "b"))
        pairs = stored(left.select("a", "b", "alike"), "candidates")
        n_open, before = pairs.count(), n_open


def scattered_sets(sets: DataFrame, groups: DataFrame, size: int) -> DataFrame:
    """The sets of regions with more than ``size`` sets that are in several components.

    Returns ``id``, ``component`` and whether the set is ``outside`` the largest
    component of such a region. Two sets that share a region and differ in
    component are both here, and one of them at least is outside.
    """
    placed = sets.join(groups, "id", "left").select(
        "id", "signature", F.coalesce("component", "id").alias("component"))
    rows = stored(forest_rows(placed, "component").drop("rest"), "regions")
    mixed = rows.groupBy("way", "prefix", "component").count().groupBy("way", "prefix").agg(
        F.sum("count").alias("n"), F.count("*").alias("components"),
        F.max(F.struct("count", "component")).getField("component").alias("main")).where(
        (F.col("n") > size) & (F.col("components") > 1)).select("way", "prefix", "main")
    return rows.join(mixed, ["way", "prefix"]).groupBy("id", "component").agg(
        F.max(F.col("component") != F.col("main")).alias("outside"))


def links_between(texts: DataFrame, scattered: DataFrame, shingle_size: int, similarity_percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join the components of ``scattered`` sets, from comparing
    every set that is ``outside`` with all of them.

    The outside sets are sent to all tasks in blocks, as an index from shingles to
    sets; each block is one pass over the others. A task leaves out links between
    components that it has already joined.
    """
    id_type = texts.schema["id"].dataType.simpleString()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingles(words, shingle_size) for words in hashed_words(batch["text"])]
            yield pd.DataFrame({"id": batch["id"], "component": batch["component"], "outside": batch["outside"],
                                "n": [len(x) for x in found], "items": [x.tobytes() for x in found]})

    sets = stored(texts.join(scattered, "id").mapInPandas(
        read, f"id {id_type}, component {id_type}, outside boolean, n long, items binary"), "scattered-sets")
    outside = sets.where("outside")
    blocks = -(-(outside.agg(F.sum("n")).first()[0] or 0) // SENT_SHINGLES)

    def found_by(block: int) -> DataFrame:
        part = outside.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).select("id", "component", "n", "items").collect()
        items = np.frombuffer(b"".join(row["items"] for row in part), np.uint64)
        order = np.argsort(items, kind="stable")
        keys, first = np.unique(items[order], return_index=True)
        sent = sets.sparkSession.sparkContext.broadcast((
            [row["id"] for row in part], [row["component"] for row in part], np.array([row["n"] for row in part], np.int64),
            keys, np.append(first, len(items)), np.repeat(np.arange(len(part)), [row["n"] for row in part])[order]))

        def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            ids, components, sizes, keys, begins, owners = sent.value
            above: dict = {}

            def top(x):
                while x in above:
                    x = above[x]
                return x

            for batch in batches:
                links = []
                for row in batch.itertuples() if len(ids) else ():
                    own = np.frombuffer(row.items, np.uint64)
                    place = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
                    place = place[keys[place] == own]
                    held = begins[place + 1] - begins[place]
                    at = np.repeat(begins[place] - np.cumsum(held) + held, held) + np.arange(held.sum())
                    common = np.bincount(owners[at], minlength=len(ids))
                    for other in np.flatnonzero(common * 100 >= (sizes + row.n - common) * similarity_percent).tolist():
                        one, two = top(row.component), top(components[other])
                        if one != two:
                            above[max(one, two)] = min(one, two)
                            links.append((row.id, ids[other]))
                yield pd.DataFrame(links, columns=["a", "b"])

        return sets.repartition(shuffle_parts(sets.sparkSession)).mapInPandas(compare, f"a {id_type}, b {id_type}")

    links = sets.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    for block in range(blocks):
        links = links.union(found_by(block))
    return links


def near_duplicates(docs: DataFrame, shingle_size: int = 5, similarity_percent: int = 80, reach: int = 1,
                    wide_reach: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their shingle sets' intersection has at least
    ``similarity_percent`` of the union's size. ``component_id`` is the smallest
    id reachable over links; the document that has it as its own id is ``kept``.
    A document with fewer words than ``shingle_size`` has one shingle. One
    without words, or with a null text, has none and is linked with nothing.
    Each row goes by its own text, also when ids repeat; repeated rows are kept
    or not alike. A row with a null id stays alone, with a null component, and
    is kept. Other columns are ignored.
    """
    every = stored(shingle_sets(docs, shingle_size, id_col, text_col), "shingle-sets")
    known = every.where(F.col("id").isNotNull() & F.col("same").isNotNull())
    classes = stored(known.groupBy("same").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("signature").alias("signature"),
        F.count("*").alias("members")), "set-classes")

    # A pair at the limit agrees in fewer values than this once in 10^5 times.
    limit = similarity_percent / 100
    likely = limit - 4.3 * (limit * (1 - limit) / VALUES) ** 0.5

    def promising(some: DataFrame) -> DataFrame:
        return _with_both(some, classes, ["n", "signature"]).where(
            F.least("a_n", "b_n") * 100 >= F.greatest("a_n", "b_n") * similarity_percent).select(
            "a", "b", _agreement("a_signature", "b_signature").alias("alike")).where(F.col("alike") >= likely)

    close = stored(neighbours(classes, reach), "neighbours")
    near = stored(promising(close), "candidates")
    central = centres(classes, close, near, limit).join(near, ["a", "b"], "left_anti")
    pairs = near.union(stored(promising(central), "candidates"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    links = confirmed_links(texts, pairs, shingle_size, similarity_percent)
    groups = stored(connected(links), "groups")

    # Most of a dense region is connected now. What is not yet looks further along every order.
    open_sets = classes.join(_ends(close), "id", "left_semi").join(groups, "id", "left").select(
        "id", "n", "signature", F.coalesce("component", "id").alias("component"))
    far = stored(distant_neighbours(open_sets, wide_reach, similarity_percent), "distant-neighbours")
    if not far.isEmpty():
        links = links.union(confirmed_links(texts, far, shingle_size, similarity_percent, likeliest_first=False))
        groups = stored(connected(links), "groups")

    # Regions up to that size have been compared whole.
    scattered = stored(scattered_sets(open_sets.select("id", "signature"), groups, wide_reach + 1), "scattered")
    if not scattered.isEmpty():
        more = stored(links_between(texts, scattered, shingle_size, similarity_percent), "links-between")
        if not more.isEmpty():
            groups = connected(links.union(more))

    # Copies take the component of their set, which many documents may share.
    placed = classes.join(groups, "id", "left").select(
        "same", "members", F.lit(every.count()).alias("total"), F.coalesce("component", "id").alias("component"))
    return weighted_lookup_join(every, placed, key="same", weight="members", total="total",
                                payload=["component"], spread=["id"]).select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"))
