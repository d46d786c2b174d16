"""Approximate nearest neighbours by inner product, with a tiny index.

Inner products become distances: every vector gets one more component that
brings all to the same length, queries get a zero there.  Gaussian projections
(which are stable: a distance d becomes d times a chi variable) reduce the
vectors to a few dimensions, indexed by a kd-tree.  A query verifies the leaves
in the order of their projected distance.  It stops when, by the chi-square
distribution, a vector nearer than the k-th found so far would almost surely
have been met.

Candidates and queries are dealt into blocks of bounded size; each pair of
blocks is searched by itself, and a query's results are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webframes.llm.vectors import matrix, usable_vectors

CANDIDATES_PER_BLOCK, QUERIES_PER_BLOCK = 16_384, 4_096
PROJECTED, LEAF = 8, 128
#: Chance that a nearer vector would have been met before the search stops.
CERTAINTY = 0.98


def chi_square_quantile(p: float, degrees: int) -> float:
    """The value below which a chi-square variable with an even number of
    degrees of freedom lies with probability ``p``."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        x = (low + high) / 2
        tail = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (x, high) if 1 - tail < p else (low, x)
    return high


class KdTree:
    """Leaves of at most LEAF points from splits at the median of the widest dimension."""

    def __init__(self, points: np.ndarray):
        self.leaves, waiting = [], [np.arange(len(points))]
        while waiting:
            own = waiting.pop()
            if len(own) <= LEAF:
                self.leaves.append(own)
                continue
            axis, middle = int(np.ptp(points[own], axis=0).argmax()), len(own) // 2
            order = np.argpartition(points[own, axis], middle)
            waiting += [own[order[:middle]], own[order[middle:]]]
        self.low = np.array([points[own].min(0) for own in self.leaves])
        self.high = np.array([points[own].max(0) for own in self.leaves])

    def squared_distances(self, queries: np.ndarray) -> np.ndarray:
        """Squared distance of each query to the box around each leaf."""
        total = np.zeros((len(queries), len(self.leaves)))
        for d in range(queries.shape[1]):
            q = queries[:, d:d + 1]
            total += np.maximum(0, np.maximum(self.low[:, d] - q, q - self.high[:, d])) ** 2
        return total


def search_block(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, k: int,
                 certainty: float = CERTAINTY) -> tuple[np.ndarray, np.ndarray]:
    """Positions (query, candidate) of each query's ``k`` best candidates in
    one block, itself excluded.  The longest candidates meet every query, so
    that a few very long ones don't blur the distances of the others."""
    order = np.argsort(ids, kind="stable")
    ids, x = ids[order], x[order]
    norms, lengths = np.sqrt((x * x).sum(1)), np.sqrt((q * q).sum(1))
    best, which = np.full((len(q), k), -np.inf), np.zeros((len(q), k), np.int64)

    def meet(rows: np.ndarray, own: np.ndarray) -> None:
        # The product's last digits depend on a vector's place, so what may be good enough is summed again by itself.
        rough = q[rows] @ x[own].T + 1e-12 * lengths[rows, None] * norms[own]
        i, j = np.nonzero((rough >= best[rows, -1:]) & (ids[own] != query_ids[rows, None]))
        scores = np.full(rough.shape, -np.inf)
        scores[i, j] = (q[rows[i]] * x[own[j]]).sum(1)
        some = np.unique(i)
        both = np.concatenate([best[rows[some]], scores[some]], axis=1)
        places = np.concatenate([which[rows[some]], np.tile(own, (len(some), 1))], axis=1)
        first = np.lexsort((places, -both))[:, :k]
        best[rows[some]], which[rows[some]] = np.take_along_axis(both, first, 1), np.take_along_axis(places, first, 1)

    by_length = np.argsort(norms, kind="stable")
    rest, active = by_length[:-LEAF], np.arange(len(q))
    for at in range(0, len(q), LEAF):
        meet(active[at:at + LEAF], by_length[-LEAF:])
    if len(rest):
        longest = norms[rest[-1]]
        lift = np.sqrt(np.maximum(0, longest ** 2 - norms[rest] ** 2))
        axes = np.random.default_rng(x.shape[1]).normal(size=(x.shape[1] + 1, PROJECTED))
        tree = KdTree(np.column_stack([x[rest], lift]) @ axes)
        reach = tree.squared_distances(q @ axes[:-1])
        visits = np.argsort(reach, axis=1)
        quantile = chi_square_quantile(certainty, PROJECTED)
        for turn in range(len(tree.leaves)):
            squared = lengths[active] ** 2 + longest ** 2 - 2 * best[active, -1]
            active = active[(turn == 0) | (reach[active, visits[active, turn]] < quantile * squared)]
            if not len(active):
                break
            leaf_of = visits[active, turn]
            grouped = np.argsort(leaf_of, kind="stable")
            for part in np.split(grouped, np.flatnonzero(np.diff(leaf_of[grouped])) + 1):
                meet(active[part], rest[tree.leaves[leaf_of[part[0]]]])
    rows, column = np.nonzero(best > -np.inf)
    return rows, order[which[rows, column]]


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query.

    Both tables hold vec_id and embedding.  Returns query_id, rank (from 1),
    vec_id and score, the inner product in double precision; ties go to the
    smaller vec_id.  A query is no candidate of its own, and has fewer results
    where there are fewer candidates.  Vectors that can't be compared (see
    ``comparable``) take no part, and vectors of different lengths don't
    meet.  Repeated rows are one candidate or query.
    """
    x = usable_vectors(candidates).dropDuplicates(["vec_id", "x"]).withColumn("n", F.size("x"))
    q = usable_vectors(queries).dropDuplicates(["vec_id", "x"]).withColumn("n", F.size("x"))
    blocks = -(-max(1, x.count()) // CANDIDATES_PER_BLOCK)
    query_blocks = -(-max(1, q.count()) // QUERIES_PER_BLOCK)

    def dealt(table: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return (table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)))))

    def search(found: pa.Table, asked: pa.Table) -> pa.Table:
        rows = found.num_rows and asked.num_rows
        out = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if rows:
            ids, asked_ids = found.column("vec_id").to_numpy(), asked.column("vec_id").to_numpy()
            x, q = matrix(found.column("x"), len(ids)), matrix(asked.column("x"), len(asked_ids))
            i, j = search_block(ids, x, asked_ids, q, k)
            out = [asked_ids[i], ids[j], (q[i] * x[j]).sum(1)]
        return pa.table({"query_id": pa.array(out[0], pa.int64()), "vec_id": pa.array(out[1], pa.int64()),
                         "score": pa.array(out[2], pa.float64())})

    key = ["n", "block", "query_block"]
    found = (dealt(x, "block", blocks, "query_block", query_blocks).groupBy(key)
             .cogroup(dealt(q, "query_block", query_blocks, "block", blocks).groupBy(key))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest).cast("int")).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
