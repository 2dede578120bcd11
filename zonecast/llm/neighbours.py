"""Approximate nearest neighbours by largest inner product.

Vectors are cut into blocks, and every block of queries meets every block of
vectors. In a block, each vector gets one more coordinate that lifts all to the
same length, so the largest inner product is the smallest distance. A random
projection to a few dimensions (normal weights are 2-stable: projected squared
distances are chi-square distributed around the true ones) is indexed by a
kd-tree. A query takes the leaves nearest to its projection one after another
and verifies their vectors exactly. It stops when, by the chi-square test, a
vector nearer than its current k-th would have turned up already with the
wanted confidence.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.llm.frames import quoted

#: Projected dimensions (even, for the closed form of the test), vectors in a leaf.
PROJECTED, LEAF = 8, 64
#: Vectors and queries in a block.
VECTORS, QUERIES = 8192, 4096


def chi_square(x: np.ndarray) -> np.ndarray:
    """Chance that a chi-square variable of ``PROJECTED`` degrees of freedom is below ``x``."""
    half = np.asarray(x, "float64") / 2
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(PROJECTED // 2))


class Index:
    """The distinct vectors of one block, in the order of a kd-tree over their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.k = k
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], np.ascontiguousarray(vectors[order])
        _, first, same = np.unique(vectors.view(f"V{vectors.itemsize * vectors.shape[1]}").ravel(), return_index=True, return_inverse=True)
        same = same.ravel()
        by_vector = np.argsort(same, kind="stable")
        distinct = vectors[first]
        squares = (distinct**2).sum(axis=1)
        self.length = squares.max()
        weights = np.random.default_rng(11).standard_normal((vectors.shape[1] + 1, PROJECTED))
        self.weights = weights[:-1]
        projected = distinct @ self.weights + np.sqrt(self.length - squares)[:, None] * weights[-1]
        leaves = self._split(projected)
        order = np.concatenate(leaves)
        self.vectors = distinct[order]
        self.ends = np.cumsum([len(x) for x in leaves])
        self.low = np.array([projected[x].min(axis=0) for x in leaves])
        self.high = np.array([projected[x].max(axis=0) for x in leaves])
        # ids of each distinct vector, ascending
        starts = np.searchsorted(same[by_vector], np.arange(len(first) + 1))
        self.ids = [ids[by_vector[starts[i]: min(starts[i + 1], starts[i] + k + 1)]] for i in order]

    @staticmethod
    def _split(points: np.ndarray) -> list[np.ndarray]:
        leaves, todo = [], [np.arange(len(points))]
        while todo:
            at = todo.pop()
            if len(at) <= LEAF:
                leaves.append(at)
                continue
            axis = np.ptp(points[at], axis=0).argmax()
            at = at[np.argpartition(points[at, axis], len(at) // 2)]
            todo += [at[len(at) // 2:], at[: len(at) // 2]]
        return leaves

    def search(self, own_id: int, query: np.ndarray, confidence: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` best vectors found, the query's own row left out."""
        place = query @ self.weights
        bound = (np.maximum(0, np.maximum(self.low - place, place - self.high)) ** 2).sum(axis=1)
        leaves = np.argsort(bound)
        wanted, seen, at, step = self.k + 1, [], 0, 4
        products = np.zeros(0)
        while at < len(leaves):
            rows = np.concatenate([np.arange(self.ends[i - 1] if i else 0, self.ends[i]) for i in leaves[at: at + step]])
            seen.append(rows)
            products = np.concatenate([products, self.vectors[rows] @ query])
            at += step
            if len(products) >= wanted and at < len(leaves):
                least = np.partition(products, -wanted)[-wanted]
                distance = max(self.length + query @ query - 2 * least, 1e-300)
                if chi_square(bound[leaves[at]] / distance) >= confidence:
                    break
        rows = np.concatenate(seen)
        if len(rows) > wanted:  # and all that rounding may have put behind
            least = np.partition(products, -wanted)[-wanted]
            rows = rows[products >= least - 1e-9 * (1 + abs(least))]
        score = np.repeat((self.vectors[rows] * query).sum(axis=1), [len(self.ids[r]) for r in rows])
        ids = np.concatenate([self.ids[r] for r in rows])
        score, ids = score[ids != own_id], ids[ids != own_id]
        best = np.lexsort((ids, -score))[: self.k]
        return ids[best], score[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            confidence: float = 0.95) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest of ``vectors`` to each of ``queries``.

    Nearest is the largest inner product, ties to the smaller id; a row is no
    neighbour of the query with its own id. ``confidence`` is the chance with
    which each true neighbour is found, or better. Null and zero vectors and
    those with null or non-finite components take no part, nor do rows without
    an id; only vectors of the same length are compared. Ids are integers.
    """
    def usable(df: DataFrame) -> DataFrame:
        v = quoted(vector_col).cast("array<double>")
        return df.select(quoted(id_col).cast("long").alias("id"), v.alias("v")).where(
            F.col("id").isNotNull() & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0))

    vectors, queries = usable(vectors), usable(queries)
    blocks, turns = (max(1, math.ceil(df.count() / size)) for df, size in ((vectors, VECTORS), (queries, QUERIES)))

    def dealt(df: DataFrame, own: str, number: int, other: str, times: int) -> DataFrame:
        return df.withColumns({"width": F.size("v"), own: F.pmod(F.xxhash64("id"), F.lit(number)).cast("int"),
                               other: F.explode(F.sequence(F.lit(0), F.lit(times - 1)))})

    def matrix(table: pa.Table) -> np.ndarray:
        return table["v"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)

    def search(found: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if found.num_rows and asked.num_rows:
            index = Index(found["id"].to_numpy(), matrix(found), k)
            for query_id, query in zip(asked["id"].to_numpy(), matrix(asked), strict=True):
                ids, score = index.search(query_id, query, confidence)
                out.append((np.full(len(ids), query_id), ids, score))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] or [np.zeros(0, "int64"), np.zeros(0, "int64"), np.zeros(0)]
        return pa.table(columns, ["query_id", "id", "score"])

    keys = ["width", "block", "turn"]
    found = (dealt(vectors, "block", blocks, "turn", turns).groupBy(*keys)
             .cogroup(dealt(queries, "turn", turns, "block", blocks).groupBy(*keys))
             .applyInArrow(search, "query_id long, id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
