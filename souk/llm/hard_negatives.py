"""Mining hard negatives: the rows of another label that score almost as high as a positive.

Vectors are rounded to integers, so inner products are exact. They are packed into
shards, each an R-tree built by sort-tile-recursive packing: rows are sorted by one
coordinate, cut into slabs, each slab by the next coordinate, and so on. A node's
bounding box gives an interval per coordinate, and with an anchor's vector an
interval for the inner products below it. A best-first search opens the node with
the largest upper end and leaves out those outside the score window, of the wrong
label, or strictly below the worst score kept so far.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.frames import shuffle_parts
from souk.session import fresh_folder, stored

#: Rows in a leaf, children of an inner node, and rows in a shard at most.
LEAF, FANOUT, SHARD_ROWS = 128, 16, 65_536
#: Anchors that are sent to all shards at a time.
SENT_ANCHORS = 20_000


def vector_rows(rows: DataFrame, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                label_col: str = "label") -> DataFrame:
    """``id``, ``label`` and ``vector``, each component times ``scale`` and rounded down.

    Rows with a null id, label or vector, or any null or non-finite component, are left out.
    """
    parts = F.col(vector_col).cast("array<double>")
    usable = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & parts.isNotNull()).where(usable).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.transform(parts, lambda x: F.floor(scale * x).cast("double")).alias("vector"))


def _matrix(vectors: pd.Series | list, width: int = 0) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), max([width, *map(len, vectors)])))
    for row, vector in zip(out, vectors, strict=True):
        row[:len(vector)] = vector
    return out


def tiled(vectors: np.ndarray, leaf: int) -> np.ndarray:
    """The order of rows in which every ``leaf`` of them are near each other (sort-tile-recursive).

    Coordinates are taken by how far they spread, widest first.
    """
    coordinates = np.argsort(-vectors.var(axis=0), kind="stable") if vectors.size else []

    def tile(rows: np.ndarray, depth: int) -> list[np.ndarray]:
        leaves = -(-len(rows) // leaf)
        if leaves < 2 or depth == len(coordinates):
            return [rows]
        rows = rows[np.argsort(vectors[rows, coordinates[depth]], kind="stable")]
        slabs = max(2, round(leaves ** (1 / (len(coordinates) - depth))))
        size = -(-leaves // slabs) * leaf
        return [part for at in range(0, len(rows), size) for part in tile(rows[at:at + size], depth + 1)]

    return np.concatenate(tile(np.arange(len(vectors)), 0)) if len(vectors) else np.empty(0, np.int64)


def build_index(rows: DataFrame) -> DataFrame:
    """One row per shard with packed arrays ``ids``, ``labels`` and ``vectors`` in the order of the tree's leaves.

    Rows are dealt to shards by label and first coordinate, so a shard holds few labels.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def shard(rows: pd.DataFrame) -> pd.DataFrame:
            vectors, labels = _matrix(rows["vector"]), rows["label"].to_numpy()
            order = np.concatenate([own[tiled(vectors[own], LEAF)] for own in (
                np.flatnonzero(labels == label) for label in np.unique(labels))])
            return pd.DataFrame({"ids": [rows["id"].to_numpy()[order].tobytes()], "labels": [labels[order].tobytes()],
                                 "vectors": [vectors[order].tobytes()]})

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= SHARD_ROWS:
                yield shard(pd.concat(held, ignore_index=True))
                held, size = [], 0
        if size:
            yield shard(pd.concat(held, ignore_index=True))

    return rows.repartitionByRange(
        shuffle_parts(rows.sparkSession), "label", F.get("vector", F.lit(0)), "id").mapInPandas(
        pack, "ids binary, labels binary, vectors binary")


class Tree:
    """An R-tree over a shard; ``levels`` go from the leaves to the root and hold each node's box and labels."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        # A leaf ends after LEAF rows or with its label.
        first = np.flatnonzero(np.append(True, labels[1:] != labels[:-1]))
        sizes = np.diff(np.append(first, len(labels)))
        self.starts = np.concatenate([np.arange(at, at + size, LEAF) for at, size in zip(first, sizes, strict=True)])
        self.ends = np.append(self.starts[1:], len(labels))
        at, boxes = self.starts, (vectors, vectors, labels, labels)
        self.levels = []
        while True:
            boxes = tuple(end.reduceat(x, at, axis=0) for end, x in zip(
                (np.minimum, np.maximum, np.minimum, np.maximum), boxes, strict=True))
            self.levels.append(boxes)
            if len(at) == 1:
                return
            at = np.arange(0, len(at), FANOUT)

    def search(self, anchor: int, vector: np.ndarray, k: int, low: float, high: float, label: int, same: bool,
               scores: dict[int, np.ndarray]) -> list[tuple[int, int]]:
        """The first ``k`` rows, as ``(score, -id)``, that score from ``low`` to ``high`` and
        have the ``label`` (or, without ``same``, another); ``scores`` keeps those of opened leaves."""
        up, down = np.maximum(vector, 0), np.minimum(vector, 0)
        best: list[tuple[int, int]] = []
        queue: list[tuple[float, int, int]] = []

        def put(level: int, first: int, last: int) -> None:
            least, most, label_from, label_to = (x[first:last] for x in self.levels[level])
            tops, bottoms = most @ up + least @ down, least @ up + most @ down
            fits = (label_from <= label) & (label <= label_to) if same else (label_from != label) | (label_to != label)
            for node in np.flatnonzero(fits & (tops >= low) & (bottoms <= high)).tolist():
                heapq.heappush(queue, (-float(tops[node]), level, first + node))

        put(len(self.levels) - 1, 0, 1)
        while queue:
            top, level, node = heapq.heappop(queue)
            if len(best) == k and -top < best[0][0]:
                break
            if level:
                put(level - 1, node * FANOUT, min((node + 1) * FANOUT, len(self.levels[level - 1][0])))
                continue
            rows = slice(self.starts[node], self.ends[node])
            if node not in scores:
                scores[node] = self.vectors[rows] @ vector
            got = scores[node]
            fits = (got >= max(low, best[0][0] if len(best) == k else low)) & (got <= high) & (self.ids[rows] != anchor)
            if (self.labels[self.starts[node]] == label) == same:
                for row in np.flatnonzero(fits).tolist():
                    hit = (int(got[row]), -int(self.ids[rows][row]))
                    if len(best) < k:
                        heapq.heappush(best, hit)
                    elif hit > best[0]:
                        heapq.heapreplace(best, hit)
        return best


def _over_shards(index: DataFrame, anchors: DataFrame, k: int, same: bool, low_percent: int = 0) -> DataFrame:
    """The best rows per anchor and window: ``anchor_id``, ``positive_id``, ``positive_score``, ``rank``, ``id``, ``score``.

    ``anchors`` has ``id``, ``label``, ``vector`` and ``windows``, pairs of a positive's
    id and score. With ``same``, rows of the anchor's label are sought whatever their
    score. Blocks of anchors are sent to all shards one after another; each block's
    result is written before the next is sent.
    """
    spark = index.sparkSession
    blocks = max(1, -(-anchors.count() // SENT_ANCHORS))
    folder = fresh_folder(spark, "nearest-rows")
    for block in range(blocks):
        part = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).select("id", "label", "vector", "windows")
        sent = spark.sparkContext.broadcast([(row.id, row.label, np.array(row.vector), [tuple(w) for w in row.windows])
                                             for row in part.collect()])

        def find(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for packed in batch.itertuples(index=False):
                    ids, labels = np.frombuffer(packed.ids, np.int64), np.frombuffer(packed.labels, np.int64)
                    vectors = np.frombuffer(packed.vectors).reshape(len(ids), -1)
                    width = max([vectors.shape[1], *(len(row[2]) for row in sent.value)])
                    tree = Tree(ids, labels, np.pad(vectors, ((0, 0), (0, width - vectors.shape[1]))))
                    hits = []
                    for anchor, label, vector, windows in sent.value:
                        whole, scores = np.pad(vector, (0, width - len(vector))), {}
                        for positive, high in windows:
                            low, top = (-np.inf, np.inf) if same else (-(-high * low_percent // 100), high)
                            hits += [(anchor, positive, high, -other, score) for score, other in tree.search(
                                anchor, whole, k, low, top, label, same, scores)]
                    yield pd.DataFrame(hits, columns=["anchor_id", "positive_id", "positive_score", "id", "score"])

        index.mapInPandas(find, "anchor_id long, positive_id long, positive_score long, id long, score long").write.mode(
            "append").parquet(folder)
        sent.destroy()
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return spark.read.parquet(folder).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low_percent: int = 80,
                   scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    An anchor's positives are the rows of its label with the largest inner products;
    a positive's hard negatives are the best rows of other labels that score from
    ``low_percent`` of the positive's score up to that score. Equal scores go by the
    smaller id. ``is_anchor`` picks the anchors among ``rows``.

    Components are multiplied by ``scale`` and rounded down; scores are exact below
    2^53. Rows with a null id, label or vector, or a null or non-finite component, take
    no part; shorter vectors count as ending in zeros. An anchor is never its own
    positive, nor is any row that shares its id. Otherwise repeated rows each count,
    while an anchor that repeats is searched once. Other columns are ignored.
    """
    index = stored(build_index(vector_rows(rows, scale, id_col, vector_col, label_col)), "vector-shards")
    anchors = stored(vector_rows(rows.where(is_anchor), scale, id_col, vector_col, label_col).groupBy("id").agg(
        F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"), "anchors")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("positive_id"), F.lit(0).cast("long").alias("positive_score")))
    nearest = _over_shards(index, anchors.withColumn("windows", whole), positives, same=True)
    windows = nearest.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set(F.struct("id", "score")).alias("windows"))
    found = _over_shards(index, stored(anchors.join(windows, "id"), "anchors"), negatives, False, low_percent)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
