"""Shards of near-equal bytes that keep equal texts together: a minimax contiguous partition."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.frames import spare

#: Atomic groups per shard, and parts that a group's rows are numbered in.
CELLS_PER_SHARD = 1000
PARTS = 64


def shards_needed(ends: list[int], capacity: int) -> int:
    """How many shards of ``capacity`` the ordered groups fill when each shard takes all it can."""
    shards, start = 0, 0
    while start < ends[-1]:
        start = ends[bisect_right(ends, start + capacity) - 1]
        shards += 1
    return shards


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The smallest capacity with which ``shards`` contiguous shards hold all groups, by binary search."""
    ends = list(accumulate(sizes))
    if not ends or not ends[-1]:
        return 0
    low, high = max(max(sizes), -(-ends[-1] // shards)), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if shards_needed(ends, middle) <= shards else (middle + 1, high)
    return low


def cut_points(sizes: list[int], shards: int) -> list[int]:
    """Index of the first group of each shard but the first.

    No shard exceeds the smallest feasible capacity. Within it, every cut is
    made where the shard comes nearest to an equal share of what is left, so
    that one large group doesn't leave the last shards empty.
    """
    ends = [0, *accumulate(sizes)]
    total, capacity = ends[-1], smallest_capacity(sizes, shards)
    # reach[k]: the first group from which the last k shards can hold everything.
    reach = [len(sizes)]
    for _ in range(shards):
        reach.append(bisect_left(ends, ends[reach[-1]] - capacity))
    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        wanted = ends[at] + (total - ends[at]) / (left + 1)
        near = bisect_left(ends, wanted)
        if near and wanted - ends[near - 1] < ends[min(near, len(sizes))] - wanted:
            near -= 1
        most = bisect_right(ends, ends[at] + capacity) - 1
        at = min(max(near, reach[left], min(at + 1, len(sizes))), most)
        cuts.append(at)
    return cuts


def shard_by_bytes(docs: DataFrame, group: Column, size: Column, order: Column, shards: int) -> DataFrame:
    """Append ``shard`` (0 to ``shards`` - 1, int) and ``slot`` (place in the shard, gapless from 0, long).

    Rows with an equal ``group`` share a shard and shards hold near-equal sums
    of ``size`` (a non-null long). Existing columns named shard or slot are
    replaced. Null groups count as equal. Slots follow ``order``; rows that tie
    get distinct slots in any order. An empty table stays empty; with fewer
    groups than shards some shards stay empty.

    The ordered atomic groups of the partition are hash cells, 1,000 a shard,
    so their sizes are a list of fixed length however many documents there are;
    equal groups always share a cell. Rows are numbered in up to 64 parts a
    cell, so a text with very many copies isn't numbered by one task.
    """
    cell, part, offset = spare(docs.columns, "_cell", "_part", "_offset")
    n_cells = CELLS_PER_SHARD * shards
    keyed = docs.drop("shard", "slot").withColumns({
        cell: F.pmod(F.xxhash64(group), F.lit(n_cells)).cast("int"), part: F.pmod(F.xxhash64(order, F.lit(1)), F.lit(PARTS)).cast("int")})
    counts = keyed.groupBy(cell, part).agg(F.count("*").alias("rows"), F.sum(size).alias("bytes"))
    sizes = [0] * n_cells
    for at, total in counts.groupBy(cell).agg(F.sum("bytes")).collect():
        sizes[at] = total
    cuts = cut_points(sizes, shards)
    shard = reduce(lambda a, b: a + b, [(F.col(cell) >= c).cast("int") for c in cuts], F.lit(0))

    before = Window.partitionBy("shard").orderBy(cell, part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("shard", shard).select(
        cell, part, "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias(offset))
    place = F.row_number().over(Window.partitionBy(cell, part).orderBy(order))
    return (keyed.join(offsets, [cell, part]).withColumn("slot", F.col(offset) + place - 1)
            .drop(cell, part, offset))
