"""Connected components of a link table, by local forests and alternating star operations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.session import stored

#: Links that one task joins by itself.
TASK_LINKS = 1_000_000


def _hang_on_smallest(edges: DataFrame) -> DataFrame:
    """Each edge ``(u, v)`` with the smallest ``v`` of its ``u``, counted map-side."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(least, "u")


def smallest_reachable(u: np.ndarray, v: np.ndarray, nodes: int) -> np.ndarray:
    """For nodes ``0`` to ``nodes - 1`` with edges ``(u, v)``: the smallest node each is connected to."""
    root = np.arange(nodes)
    while len(u):
        np.minimum.at(root, np.maximum(u, v), np.minimum(u, v))
        while (root[root] != root).any():
            root = root[root]
        u, v = root[u], root[v]
        u, v = u[u != v], v[u != v]
    return root


def _forests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A task's edges as stars: every node with the smallest it is connected to by them."""
    edges = [batch for batch in batches if len(batch)]
    if edges:
        whole = pd.concat(edges)
        ids, at = np.unique(np.concatenate([whole["u"], whole["v"]]), return_inverse=True)
        root = smallest_reachable(*np.split(at, 2), len(ids))
        larger = np.flatnonzero(root != np.arange(len(ids)))
        yield pd.DataFrame({"u": ids[larger], "v": ids[root[larger]]})


def connected(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every id in ``links``.

    Links are undirected; repeated ones and loops change nothing, links with a
    null end are ignored. Each task first reduces the links that it holds to stars,
    so that few are left; up to ``TASK_LINKS``, one task holds all of them and that
    is the result. Otherwise the neighbours of a node above it are hung on the
    smallest node it knows, then those below it, until only stars are left: a
    number of steps that grows with the logarithm of the longest path, each one
    aggregation and one join. No component is ever gathered in one place.
    """
    loops = links.select(F.explode(F.array(a, b)).alias("id")).distinct()
    edges = stored(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")), "links")
    tasks = -(-edges.count() // TASK_LINKS) or 1
    edges, before = stored(edges.coalesce(tasks).mapInPandas(_forests, edges.schema), "links"), None
    while tasks > 1:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hang_on_smallest(both).where("v > u").select(
            F.col("v").alias("u"), F.least("m", "u").alias("v"))
        # A smallest node's larger neighbours keep their edge to it above.
        small = _hang_on_smallest(large.distinct())
        hung = small.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            small.select("u", F.col("m").alias("v"))).distinct()
        edges = stored(hung, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return loops.join(stars, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
