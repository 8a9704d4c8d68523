"""Connected components of a link table, by repeated contraction on Spark."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import stored


#: So few links are joined by one task, which saves many short jobs.
LINKS_AT_ONCE = 500_000


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(top, next) by union-find over all links of a small table."""
    links = [np.stack([x.column("src").to_numpy(), x.column("dst").to_numpy()], axis=1) for x in batches if x.num_rows]
    if links:
        names, ends = np.unique(np.concatenate(links), return_inverse=True)
        parent = list(range(len(names)))

        def root(node: int) -> int:
            while parent[node] != node:
                parent[node] = node = parent[parent[node]]
            return node

        for a, b in ends.reshape(-1, 2).tolist():
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(names[[root(k) for k in range(len(names))]])], ["top", "next"])


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (src, dst); component is its smallest reachable node.

    In each round every node joins the neighbour (or itself) that comes first in
    a random order, so chains shrink by a constant factor whatever their ids. Once
    few enough are left for one task, it joins the rest.
    All tables stay on the cluster; each round's are written to the shared folder.
    """
    links = stored(links.where("src <> dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct(), "links")
    found = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct().withColumn("top", F.col("node"))
    turn = 0
    while (left := links.count()):
        if left <= LINKS_AT_ONCE:
            step = links.repartition(1).mapInArrow(_joined, "top long, next long")
            found = found.join(step, "top", "left").select("node", F.coalesce("next", "top").alias("top"))
            break
        turn += 1
        both = links.union(links.select("dst", "src"))
        order = lambda node: F.struct(F.xxhash64(F.lit(turn), node).alias("rank"), node.alias("node"))
        step = stored(
            both.groupBy("src").agg(F.min(order(F.col("dst"))).alias("near"))
            .select(F.col("src").alias("top"), F.least("near", order(F.col("src"))).node.alias("next")), "links",
        )
        found = found.join(step, "top", "left").select("node", F.coalesce("next", "top").alias("top"))
        links = links.join(step.toDF("src", "a"), "src").join(step.toDF("dst", "b"), "dst").where("a <> b")
        links = stored(links.select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct(), "links")
    found = stored(found, "links")
    return found.join(found.groupBy("top").agg(F.min("node").alias("component")), "top").select("node", "component")
