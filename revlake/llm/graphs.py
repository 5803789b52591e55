"""Connected components of large graphs, and results kept in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.sources.paths import fresh_dir

#: Nodes that a task holds at once while it shortens links.
NODES_AT_ONCE = 500_000


def saved(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared folder and read back: lost executors cost no more than a reread."""
    spark = rows.sparkSession
    folder = fresh_dir(spark, name)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def shortened(links: DataFrame) -> DataFrame:
    """Links (a, b) that connect the same nodes, each node straight to the smallest one its task knows for it."""
    def lowest(above: dict[int, int], node: int) -> int:
        while above[node] != node:
            above[node] = node = above[above[node]]
        return node

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict[int, int] = {}

        def stars() -> pa.RecordBatch:
            found = [(node, lowest(above, node)) for node in above if above[node] != node]
            return pa.RecordBatch.from_arrays([pa.array([pair[side] for pair in found], pa.int64()) for side in (0, 1)], ["a", "b"])

        for batch in batches:
            for a, b in zip(*(column.to_pylist() for column in batch.columns)):
                a, b = lowest(above, above.setdefault(a, a)), lowest(above, above.setdefault(b, b))
                above[max(a, b)] = min(a, b)
            if len(above) > NODES_AT_ONCE:
                yield stars()
                above.clear()
        yield stars()

    return links.mapInArrow(run, "a long, b long")


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (columns a, b): node, root, its smallest node.

    Each task first shortens the chains among its own links, all of a node's links to
    smaller ones together, so that few are left however many ways lead through a large
    component.  A node with one link, to a smaller node, ends where that one does and waits
    for it.  The others hang ever lower: first the larger neighbours of each node are linked to
    its smallest neighbour, then the smaller ones, until nothing changes.  Each
    step is a grouping and a join, whatever the size of a component; loops from a
    node to itself and nulls do not count.
    """
    def tidy(links: DataFrame) -> DataFrame:
        return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()

    links, mark = saved(tidy(shortened(tidy(edges).repartition("a"))), "links"), None
    ends = saved(links.union(links.select("b", "a")).groupBy("a").agg(F.min("b").alias("b"), F.count("*").alias("n"))
                 .where("n = 1 and a > b").select("a", "b"), "ends")
    links = saved(links.join(ends, "a", "left_anti"), "links")
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark or not now[0]:
            break
        mark = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = tidy(larger)
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        smaller = down.join(least, "a").select("b", "least").union(least.select("a", "least"))
        links = saved(tidy(smaller.toDF("a", "b")), "links")
    roots = (links.union(links.select("b", "b")).union(ends.select("b", "b")).toDF("node", "root")
             .groupBy("node").agg(F.min("root").alias("root")))
    return roots.union(ends.join(roots.withColumnRenamed("node", "b"), "b").select("a", "root"))
