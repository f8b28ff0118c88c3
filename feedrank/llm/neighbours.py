"""Nearest vectors by inner product, with a small index of random projections.

Vectors get one more component that makes them equally long; then the largest inner
product is the smallest distance. Distances to a point, projected on a few random normal
directions, follow a chi-square law: squared and divided by the true squared distance. The
projections are kept in a kd-tree. A query takes leaves in the order of their projected
distance, measures their vectors exactly, and stops as soon as a vector as near as its
current last result would, with the wanted probability, have been met before.

The vectors are dealt into blocks by hash, each with a tree of its own; queries visit all
blocks, and only each block's best results meet.

Defined results for odd rows: vectors that are NULL or zero, hold a NULL or a non-finite
component, or have another length than most take no part; rows with a NULL id neither; rows
that repeat an id are separate candidates; equal scores are ordered by id.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrank.llm.frames import kept_once

PROJECTIONS = 8
LEAF = 64
BLOCK_VECTORS = 8_192
CONFIDENCE = 0.97


def chi_square_quantile(probability: float, degrees: int) -> float:
    """The quantile of the chi-square law for an even number of degrees of freedom."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        x = (low + high) / 2
        tail = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (x, high) if 1 - tail < probability else (low, x)
    return low


class ProjectedTree:
    """A kd-tree over projected points; a leaf is a run of ``order``, with its bounding box."""

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        self.cuts = [0]
        self._split(points, 0, len(points))
        runs = [points[self.order[a:b]] for a, b in zip(self.cuts, self.cuts[1:])]
        self.low = np.array([r.min(axis=0) for r in runs])
        self.high = np.array([r.max(axis=0) for r in runs])

    def _split(self, points: np.ndarray, a: int, b: int) -> None:
        if b - a <= LEAF:
            self.cuts.append(b)
            return
        own = points[self.order[a:b]]
        axis = np.argmax(own.max(axis=0) - own.min(axis=0))
        half = (b - a) // 2
        self.order[a:b] = self.order[a:b][np.argpartition(own[:, axis], half)]
        self._split(points, a, a + half)
        self._split(points, a + half, b)

    def distances(self, point: np.ndarray) -> np.ndarray:
        """Squared distance from a point to each leaf's box."""
        gap = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        return np.einsum("ij,ij->i", gap, gap)


def search_block(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, longest: float
) -> pd.DataFrame:
    """The ``k`` best of a block for each query: ``query_id, vec_id, score``."""
    rest = np.sqrt(np.maximum(longest**2 - np.einsum("ij,ij->i", vectors, vectors), 0))
    directions = np.random.default_rng(5).normal(size=(vectors.shape[1] + 1, PROJECTIONS))
    tree = ProjectedTree(np.column_stack((vectors, rest)) @ directions)
    ids, vectors = ids[tree.order], vectors[tree.order]
    cuts, bound = np.array(tree.cuts), chi_square_quantile(CONFIDENCE, PROJECTIONS)
    out = []
    for query_id, query in zip(query_ids, queries, strict=True):
        away = tree.distances(query @ directions[:-1])
        leaves = np.argsort(away)
        scores, rows, at, step = np.zeros(0), np.zeros(0, dtype=np.int64), 0, 4
        last = -np.inf
        while at < len(leaves):
            if len(scores) >= k:
                # Squared distance to the current last result.
                reach = max(query @ query + longest**2 - 2 * last, 0) * bound
                if away[leaves[at]] > reach:
                    break
            some = leaves[at : at + step]
            more = np.concatenate([np.arange(cuts[i], cuts[i + 1]) for i in some])
            more = more[ids[more] != query_id]
            scores = np.concatenate((scores, vectors[more] @ query))
            rows = np.concatenate((rows, more))
            if len(scores) > k:
                # Equal vectors may differ in the last digits here: keep all near the edge.
                last = np.partition(scores, -k)[-k]
                near = scores >= last - 1e-9 * (1 + abs(last))
                scores, rows = scores[near], rows[near]
            elif len(scores) == k:
                last = scores.min()
            at, step = at + step, step * 2
        exact = (vectors[rows] * query).sum(axis=1)
        best = np.lexsort((ids[rows], -exact))[:k]
        out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[rows[best]], "score": exact[best]}))
    return pd.concat(out)


def nearest(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """The ``k`` nearest of ``vectors`` (``vec_id, embedding``) to each row for which the SQL
    condition ``is_query`` holds: ``query_id, rank, vec_id, score``."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter(
        F.col("vec_id").isNotNull() & usable & F.exists("embedding", lambda x: x != 0)
    )
    square = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)
    sizes = rows.groupBy(F.size("embedding").alias("size")).agg(
        F.count("*").alias("n"), F.max(square).alias("square")
    )
    most = sizes.orderBy(F.desc("n"), "size").first()
    size, n, square = (most.size, most.n, most.square) if most else (0, 0, 0.0)
    longest = math.sqrt(square)
    rows = kept_once(rows.filter(F.size("embedding") == size))
    asked = rows.filter(is_query)

    # A task gets one block of vectors and one of queries.
    blocks = max(1, -(-n // BLOCK_VECTORS))
    parts = max(1, -(-asked.count() // BLOCK_VECTORS))
    own = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part")
    base = rows.select("*", own, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    asked = asked.select("*", part, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def search(base: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(base) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(
            base["vec_id"].to_numpy(),
            np.stack(base["embedding"]),
            asked["vec_id"].to_numpy(),
            np.stack(asked["embedding"]),
            k,
            longest,
        )

    keys = [F.col("block").cast("long"), F.col("part").cast("long")]
    found = (
        base.groupBy(*keys)
        .cogroup(asked.groupBy(*keys))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
