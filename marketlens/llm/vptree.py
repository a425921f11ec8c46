"""Approximate nearest neighbours by cosine, with a vantage-point tree per shard.

Vectors are scaled to length one, where the nearest by angle are the nearest by distance. A
tree parts the vectors of its shard at the median distance from a vantage point, again and
again. A query leaves out a side when the triangle inequality shows that nothing there can
beat what it has found; ``relax`` divides the distance it must still look within, so that
larger factors leave out more and a factor of one keeps the search exact.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import store

LEAF = 512
SHARD = 16_384
QUERIES = 4_096
#: Decimals of a cosine that are free of rounding errors.
DIGITS = 12
FOUND = "query_id long, ids array<long>, score double"


class Tree:
    """A vantage-point tree over the rows of ``unit``."""

    def __init__(self, unit: np.ndarray) -> None:
        self.unit = unit
        self.root = self.build(np.arange(len(unit)))

    def build(self, rows: np.ndarray) -> tuple:
        """(rows,) for a leaf, else (vantage row, radius, inner, outer)."""
        if len(rows) <= LEAF:
            return (rows,)
        gaps = distances(self.unit[rows[:1]], self.unit[rows[1:]])[0]
        radius, rest = np.median(gaps), rows[1:]
        inner = gaps <= radius
        if inner.all():
            return (rows,)
        return rows[0], radius, self.build(rest[inner]), self.build(rest[~inner])

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows and distances of the ``k`` nearest of each query, other than row ``own``; -1 where there are fewer."""
        best = np.full((len(queries), k), -1)
        gaps = np.full((len(queries), k), np.inf)

        def offer(at: np.ndarray, rows: np.ndarray, found: np.ndarray) -> None:
            found = np.where(rows == own[at, None], np.inf, found)
            better = (found <= gaps[at, -1:]).any(axis=1)
            at, found = at[better], found[better]
            if found.shape[1] > k:
                # Rows rise, so the first of equal distances is the smallest.
                nearest = np.argsort(found, axis=1, kind="stable")[:, :k]
                found, rows = np.take_along_axis(found, nearest, 1), rows[nearest]
            every, names = np.c_[gaps[at], found], np.c_[best[at], np.broadcast_to(rows, found.shape)]
            order = np.lexsort((names, every), axis=1)[:, :k]
            gaps[at], best[at] = np.take_along_axis(every, order, 1), np.take_along_axis(names, order, 1)

        def visit(node: tuple, at: np.ndarray) -> None:
            if not len(at):
                return
            if len(node) == 1:
                if len(node[0]):
                    offer(at, node[0], distances(queries[at], self.unit[node[0]]))
                return
            vantage, radius, inner, outer = node
            away = distances(queries[at], self.unit[vantage:vantage + 1])
            offer(at, np.array([vantage]), away)
            away = away[:, 0]
            within = away <= radius
            # The side a query lies in comes first; the other one only if its border is near enough.
            visit(inner, at[within])
            visit(outer, at[~within])
            crosses = np.abs(away - radius) <= gaps[at, -1] / relax
            visit(outer, at[within & crosses])
            visit(inner, at[~within & crosses])

        visit(self.root, np.arange(len(queries)))
        return np.where(np.isinf(gaps), -1, best), gaps


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances of unit vectors. Cosines that differ by rounding only count as equal."""
    return np.sqrt(np.maximum(2 - 2 * np.round(a @ b.T, DIGITS), 0))


def search_shard(k: int, relax: float) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Nearest vectors of one shard for one block of queries."""
    def search(shard: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "ids": [], "score": []})
        # Rows in the order of their smallest ids: ties go to lower rows.
        shard = shard.iloc[shard["ids"].str[0].argsort()]
        vectors, wanted = np.stack(shard["vector"]).astype(np.float64), np.stack(queries["vector"]).astype(np.float64)
        lengths, sizes = np.linalg.norm(vectors, axis=1), np.linalg.norm(wanted, axis=1)
        # A vector's copies count as neighbours of a query that is one of them, unless it is the only one.
        alone = {ids[0]: row for row, ids in enumerate(shard["ids"]) if len(ids) == 1}
        own = np.array([alone.get(q, -2) for q in queries["query_id"]])
        rows, _ = Tree(vectors / lengths[:, None]).search(wanted / sizes[:, None], own, k, relax)
        query, place = np.nonzero(rows >= 0)
        row = rows[query, place]
        score = np.einsum("ij,ij->i", wanted[query], vectors[row]) / (sizes[query] * lengths[row])
        return pd.DataFrame({"query_id": queries["query_id"].to_numpy()[query], "ids": shard["ids"].to_numpy()[row], "score": score})
    return search


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one that isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = 5,
                    relax: float = 4.0) -> DataFrame:
    """(query_id, rank, ``key``, score): the ``k`` nearest found of each row that ``is_query`` picks, itself left out.

    Score is the cosine in double precision; ties, to `DIGITS` digits, go to the smaller key. Vectors that are
    null, zero or not finite take no part, nor do those of another length than the query's.
    Equal vectors are indexed once, with the ``k`` + 1 smallest of their keys, which are all
    that a result can name. Each shard meets each block of queries in a task of its own, so a
    task's memory is bounded by `SHARD` and `QUERIES`.
    """
    rows = vectors.where(usable(F.col(vector))).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asked"))
    rows = rows.where("id is not null").withColumn("width", F.size("vector"))
    # Sorted in parts first, so that a vector with very many copies never gathers all their keys.
    part = Window.partitionBy("vector", F.pmod(F.xxhash64("id"), F.lit(64))).orderBy("id")
    few = rows.select("vector", "width", "id").withColumn("n", F.row_number().over(part)).where(F.col("n") <= k + 1)
    index = few.groupBy("vector", "width").agg(F.slice(F.array_sort(F.collect_set("id")), 1, k + 1).alias("ids"))
    index = store(index)
    queries = store(rows.where("asked").select(F.col("id").alias("query_id"), "vector", "width").dropDuplicates(["query_id"]))
    shards, blocks = -(-index.count() // SHARD) or 1, -(-queries.count() // QUERIES) or 1
    deal = lambda name, parts: F.pmod(F.xxhash64(name), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    left = index.withColumn("shard", deal("vector", shards)).withColumn("block", every(blocks))
    right = queries.withColumn("block", deal("query_id", blocks)).withColumn("shard", every(shards))
    task = ["width", "shard", "block"]
    found = left.groupBy(*task).cogroup(right.groupBy(*task)).applyInPandas(search_shard(k, relax), FOUND)
    named = found.select("query_id", "score", F.explode("ids").alias(key)).where(F.col(key) != F.col("query_id"))
    order = Window.partitionBy("query_id").orderBy(F.round("score", DIGITS).desc(), F.col(key))
    return named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", key, "score")
