"""Keep the best matches of many queries: in blocks of queries, in tasks, and over all tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

_LOWEST, _LAST = -(2**63) + 1, 2**63 - 1


class Best:
    """The ``k`` highest scores of each query so far; equal scores go to the smaller id, and an id counts once."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.full((queries, k), _LOWEST)
        self.ids = np.full((queries, k), _LAST)

    @property
    def least(self) -> np.ndarray:
        """The score each query's next match must reach."""
        return self.scores[:, -1]

    def offer(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        had, had_ids = self.scores[query], self.ids[query]
        better = (scores > had[-1]) | ((scores == had[-1]) & (ids < had_ids[-1]))
        if not better.any():
            return
        scores, ids = np.append(had, scores[better]), np.append(had_ids, ids[better])
        order = np.lexsort((ids, -scores))
        scores, ids = scores[order], ids[order]
        first = np.sort(np.unique(ids, return_index=True)[1])[:self.k]
        self.scores[query], self.ids[query] = _LOWEST, _LAST
        self.scores[query, :len(first)], self.ids[query, :len(first)] = scores[first], ids[first]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, id, score) of all matches kept."""
        query, place = np.nonzero(self.scores > _LOWEST)
        return query, self.ids[query, place], self.scores[query, place]


def query_blocks(queries: DataFrame, size: Column, most: int) -> Iterator[list[Row]]:
    """The rows of ``queries`` in blocks whose ``size`` adds up to about ``most``, dealt by hash."""
    blocks = -(-(queries.agg(F.sum(size)).first()[0] or 0) // most)
    for k in range(blocks):
        rows = queries.filter(F.pmod(F.xxhash64(*queries.columns), F.lit(blocks)) == k).collect()
        if rows:
            yield rows


def rank(found: DataFrame, query: str, match: str, score: str, k: int) -> DataFrame:
    """The ``k`` best of what the tasks found: (query, rank from 1, match, score)."""
    once = found.groupBy(query, match).agg(F.max(score).alias(score))
    order = Window.partitionBy(query).orderBy(F.desc(score), match)
    return once.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(query, "rank", match, score)
