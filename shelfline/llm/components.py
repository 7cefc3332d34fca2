"""Connected components of a link table, by union-find in tasks and stars between them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.frames import map_batches, settle


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of each batch by links from every node to the smallest node it reaches there."""
    for batch in batches:
        parent: dict[int, int] = {}

        def find(x: int) -> int:
            root = x
            while parent.setdefault(root, root) != root:
                root = parent[root]
            while parent[x] != root:
                parent[x], x = root, parent[x]
            return root

        for a, b in zip(batch.column("node").to_pylist(), batch.column("root").to_pylist(), strict=True):
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
        nodes = np.fromiter(parent, dtype=np.int64, count=len(parent))
        roots = np.fromiter((find(x) for x in list(parent)), dtype=np.int64, count=len(parent))
        apart = nodes != roots
        yield pa.RecordBatch.from_arrays([pa.array(nodes[apart]), pa.array(roots[apart])], names=["node", "root"])


def _link_larger(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest neighbour (or the node, if smaller)."""
    both = links.union(links.select("root", "node")).toDF("node", "near")
    least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    return both.filter("near > node").join(least, "node").select(F.col("near").alias("node"), F.col("least").alias("root"))


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    moved = links.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.union(least).filter("node <> root").distinct()


def connect(links: DataFrame) -> DataFrame:
    """Components of undirected ``links`` (two long columns); returns (node, root), root the smallest node.

    Only nodes that have a link to another node appear. Each task first joins
    what its own links connect (union-find), then rounds of star contraction
    (Kiveris et al., 2014) join the pieces; the number of links never grows and the rounds follow the
    logarithm of the longest chain. Every round is written to the checkpoint
    folder; nothing but two totals reaches the driver.
    """
    links = links.toDF("node", "root").filter("node <> root")
    links = settle(map_batches(links, _union_find, "node long, root long").distinct())
    before = None
    while True:
        totals = links.agg(F.count("*"), F.sum(F.col("root").cast("decimal(38,0)")),
                           F.countDistinct("node")).first()
        if totals == before and totals[0] == totals[2]:
            return links
        before = totals
        links = settle(_link_smaller(_link_larger(links)))
