"""Exact search for the vectors with the highest inner products, by two cover trees.

Queries and candidates each form a tree of balls. No pair from two balls can
exceed a bound given by their centres and radii, so a pair of balls is passed
over when that bound stays below the worst score that any query of the ball
still wants. Where vectors don't cluster, balls stay large and their pairs are
settled by matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shelfline.llm.best import Best, query_blocks, rank
from shelfline.llm.frames import map_batches

#: Components of the queries that meet the candidates at a time.
BLOCK_VALUES = 1_000_000
#: Vectors that a ball holds before it is split.
LEAF = 64
#: Balls of half the radius that a ball is split into at most.
CHILDREN = 32


class Ball(NamedTuple):
    """Vectors (by their rows) within ``radius`` of ``centre``."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    inner: list[Ball]


def cover(points: np.ndarray, rows: np.ndarray) -> Ball:
    """Tree over ``points[rows]``: each level covers its ball with balls of half the radius, centred on vectors.

    What a ball's covering leaves over stays together in one more ball. A ball
    is not split if its covering would leave over more than half of it.
    """
    centre = points[rows[0]]
    apart = np.linalg.norm(points[rows] - centre, axis=1)
    radius = float(apart.max())
    inner: list[Ball] = []
    if len(rows) > LEAF and radius > 0:
        left, parts = rows, []
        while len(left) and len(parts) < CHILDREN:
            near = np.linalg.norm(points[left] - points[left[0]], axis=1) <= radius / 2
            parts.append(left[near])
            left = left[~near]
        if 2 * len(left) <= len(rows):
            inner = [cover(points, part) for part in parts]
            if len(left):
                inner.append(cover(points, left))
    return Ball(centre, radius, rows, inner)


def bound(a: Ball, b: Ball) -> float:
    """No inner product between the balls is above this (Cauchy-Schwarz), with room for rounding."""
    far = a.radius * np.linalg.norm(b.centre) + b.radius * np.linalg.norm(a.centre) + a.radius * b.radius
    return (a.centre @ b.centre + far) + 1 + 1e-9 * (abs(a.centre @ b.centre) + far)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers held as floats; beyond 64 bits, the nearest 64-bit number."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a).dot(whole(b).T), -(2**63) + 2, 2**63 - 2).astype(np.int64)


def search_balls(queries: Ball, candidates: Ball, q: np.ndarray, q_ids: np.ndarray, places: np.ndarray,
                 c: np.ndarray, c_ids: np.ndarray, best: Best) -> None:
    """Go down both trees together, best bounds first; ``places`` are the queries' places in ``best``."""
    todo = [(queries, candidates)]
    while todo:
        a, b = todo.pop()
        if bound(a, b) < best.least[places[a.rows]].min():
            continue
        if b.inner and (not a.inner or b.radius >= a.radius):
            todo += sorted(((a, x) for x in b.inner), key=lambda pair: bound(*pair))
        elif a.inner:
            todo += [(x, b) for x in a.inner]
        else:
            scores, ids = products(q[a.rows], c[b.rows]), c_ids[b.rows]
            for i in np.flatnonzero(scores.max(axis=1) >= best.least[places[a.rows]]):
                other = ids != q_ids[a.rows[i]]
                best.offer(places[a.rows[i]], ids[other], scores[i, other])


def _by_length(column: pa.Array, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, scaled vectors) for each length of vector in a list column."""
    length = column.value_lengths().to_numpy(zero_copy_only=False)
    for n in np.unique(length):
        rows = np.flatnonzero(length == n)
        parts = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
        yield rows, np.floor(scale * parts).reshape(len(rows), n)


def whole_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the rows that have an id and a vector with finite components only."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("float")) < float("inf")))
    return df.filter(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).filter(finite).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))


def search(candidates: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
           scale: int = 1024) -> DataFrame:
    """The ``k`` candidates with the highest inner products for each query: (query_id, rank, ``id_col``, score).

    Both tables have ``id_col`` and ``vector_col``. Components count as
    floor(``scale`` * component), so that scores are exact whole numbers. Equal
    scores are ranked by id. A query never finds its own id.

    Rows without an id, and vectors that are null or hold null or non-finite
    components (or some beyond the range of floats), take no part. Vectors of different lengths don't match. Rows
    that share an id count as one, with the best score of any. Other columns
    are ignored, whatever their names.

    Queries are taken in blocks of a million components. Each block is sent to
    the tasks and meets all candidates, which aren't shuffled; a task passes on
    at most ``k`` rows a query.
    """
    candidates, queries = (whole_vectors(df, id_col, vector_col) for df in (candidates, queries))
    found = [_search_block(candidates, block, scale, k) for block in query_blocks(queries, F.size("vector") + 1, BLOCK_VALUES)]
    none = candidates.sparkSession.createDataFrame([], "query_id long, id long, score long")
    return rank(reduce(DataFrame.union, found, none), "query_id", "id", "score", k).withColumnRenamed("id", id_col)


def _search_block(candidates: DataFrame, rows: list[Row], scale: int, k: int) -> DataFrame:
    ids, column = np.array([r.id for r in rows]), pa.array([r.vector for r in rows], pa.list_(pa.float64()))
    shared = candidates.sparkSession.sparkContext.broadcast((ids, list(_by_length(column, scale))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, groups = shared.value
        best = Best(len(ids), k)
        trees = {v.shape[1]: (cover(v, np.arange(len(v))), v, ids[at], at) for at, v in groups}
        for batch in batches:
            for at, c in _by_length(batch.column("vector"), scale):
                if c.shape[1] in trees:
                    tree, q, q_ids, places = trees[c.shape[1]]
                    search_balls(tree, cover(c, np.arange(len(c))), q, q_ids, places, c, batch.column("id").to_numpy()[at], best)
        query, found, scores = best.found()
        yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(found), pa.array(scores)], names=["query_id", "id", "score"])

    return map_batches(candidates, run, "query_id long, id long, score long")
