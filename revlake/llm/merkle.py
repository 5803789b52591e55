"""A Merkle manifest of a table: one root for all rows, and for every row the siblings that prove it.

Rows are leaves of one tree for each group, the groups' roots are leaves of a last
tree, and a node is the digest of up to three nodes below it.  A tree is stored as
aligned subtrees, each in van Emde Boas order: a subtree is cut at half its height,
first comes the upper half, then each lower one, and all of them are laid out the
same way.  Whatever the size of a cache line or page, a path from leaf to root
touches few of them.  Subtrees are built from the leaves up, and each layer of their
roots is again cut into subtrees.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from revlake.llm.graphs import saved

#: Nodes below a node, height of a stored subtree, and its number of leaves.
BRANCHES, HEIGHT = 3, 6
LEAVES = BRANCHES ** HEIGHT
#: A step up the tree: the digests of the siblings before and after a node.
PATH = "array<struct<before: string, after: string>>"


def leaf_digest(*values: Column) -> Column:
    """The digest of a row's values, each with its length in bytes; null is a dash."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts)), 256)


def document_digest(documents: DataFrame, text: Column) -> Column:
    """The digest of a document with ``text`` in place of its own."""
    return leaf_digest(*(documents[name] for name in ("doc_id", "source", "lang", "n_chars")), text)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def tree_size(levels: int) -> int:
    """Nodes of a whole tree with so many levels."""
    return (BRANCHES ** levels - 1) // (BRANCHES - 1)


def address(levels: int, depth: int, place: np.ndarray) -> np.ndarray:
    """Where the nodes number ``place`` at ``depth`` lie in a stored tree with so many levels."""
    if levels == 1:
        return np.zeros_like(place)
    upper = levels // 2
    if depth < upper:
        return address(upper, depth, place)
    tree, inner = np.divmod(place, BRANCHES ** (depth - upper))
    return tree_size(upper) + tree * tree_size(levels - upper) + address(levels - upper, depth - upper, inner)


@lru_cache(maxsize=64)
def addresses(levels: int, depth: int) -> np.ndarray:
    """The addresses of all nodes at ``depth``."""
    return address(levels, depth, np.arange(BRANCHES ** depth))


def height_of(leaves: int) -> int:
    """Height of the subtree that holds the first leaves of a tree with so many."""
    return next((height for height in range(HEIGHT) if BRANCHES ** height >= leaves), HEIGHT)


def stored_tree(leaves: Sequence[bytes], height: int) -> np.ndarray:
    """The nodes above up to BRANCHES ** height leaves; missing ones are empty."""
    nodes, row = np.zeros(tree_size(height + 1), "S64"), leaves
    for depth in range(height, -1, -1):
        nodes[addresses(height + 1, depth)[:len(row)]] = row
        row = [sha256(b"".join(row[start:start + BRANCHES])).hexdigest().encode() for start in range(0, len(row), BRANCHES)]
    return nodes


def siblings(nodes: np.ndarray, place: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For leaves of a stored tree, the joined digests before and after their path, level by level upwards."""
    height = next(height for height in range(HEIGHT + 1) if tree_size(height + 1) == len(nodes))
    before, after = [], []
    for depth in range(height, 0, -1):
        place, own = np.divmod(place, BRANCHES)
        run = nodes[addresses(height + 1, depth).reshape(-1, BRANCHES)[place]]
        pick = lambda wanted: reduce(np.char.add, [np.where(wanted(number), run[:, number], b"") for number in range(BRANCHES)])
        before.append(pick(lambda number: number < own))
        after.append(pick(lambda number: number > own))
    return before, after


def numbered(rows: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """``rows`` with ``place``, their number within ``group`` from 0 by ``order``, ``size``, the group's rows, and ``tree``.

    ``tree`` is a number that ascends with the group, null first.  Rows are sorted
    by ranges and counted range by range, so a group of any size is spread out.
    """
    keys = [group, *order]
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranged = saved(ranged.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)), name)
    runs = ranged.groupBy(F.col(group).alias("of"), F.col("part").alias("run")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("of")
    earlier = whole.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("of", "run", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                       F.sum("n").over(whole).alias("size"), F.min("first").over(whole).alias("tree"))
    return (ranged.join(runs, (F.col("run") == F.col("part")) & F.col("of").eqNullSafe(F.col(group)))
            .withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "of", "run", "shift"))


def subtrees(nodes: DataFrame) -> list[DataFrame]:
    """The stored subtrees over ``nodes`` (tree, place, size, digest), layer by layer.

    Each layer has tree, block, size, the tree's nodes in this layer, nodes, the
    subtree, and top, its root.  A layer has one subtree for LEAVES nodes.
    """
    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        place, size = table["place"][0].as_py(), table["size"][0].as_py()
        stored = stored_tree([digest.encode() for digest in table["digest"].to_pylist()], height_of(size))
        return pa.table({"tree": table["tree"][:1], "block": [place // LEAVES], "size": [size],
                         "nodes": [stored.tobytes()], "top": [stored[0].decode()]})

    layers, largest = [], nodes.agg(F.max("size")).first()[0]
    while largest:
        layers.append(saved(nodes.select("tree", "place", "size", "digest", F.expr(f"place div {LEAVES}").alias("block"))
                            .groupBy("tree", "block").applyInArrow(build, "tree long, block long, size long, nodes binary, top string"),
                            "merkle-subtrees"))
        nodes = layers[-1].where(F.col("size") > LEAVES).select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("size") / LEAVES).alias("size"), F.col("top").alias("digest"))
        largest = -(-largest // LEAVES) if largest > LEAVES else 0
    return layers


def with_paths(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """``nodes`` (tree, place and more) with subroot and the path to the root of all trees.

    ``blocks`` are the subtrees that hold the nodes, with the same two columns for their own roots.
    """
    columns = nodes.columns
    schema = StructType(nodes.schema.fields + StructType.fromDDL(f"subroot string, path {PATH}").fields)
    types = to_arrow_schema(schema)

    def climb(found: pa.Table, block: pa.Table) -> pa.Table:
        if not found.num_rows:
            return types.empty_table()
        nodes = np.frombuffer(block["nodes"][0].as_py(), "S64")
        before, after = siblings(nodes, found["place"].to_numpy() % LEAVES)
        onward, count = block["path"][0].as_py(), found.num_rows
        sides = [np.array([*levels, *([step[side].encode()] * count for step in onward)], "S128").reshape(-1, count).T.ravel().tolist()
                 for side, levels in (("before", before), ("after", after))]
        steps = pa.StructArray.from_arrays([pa.array(side, pa.string()) for side in sides], ["before", "after"])
        path = pa.ListArray.from_arrays(pa.array(np.arange(count + 1) * (len(steps) // count), pa.int32()), steps)
        subroot = pa.array([block["subroot"][0].as_py()] * count, pa.string())
        return pa.Table.from_arrays([*(found[name] for name in columns), subroot, path], schema=types)

    held = nodes.withColumn("within", F.expr(f"place div {LEAVES}")).groupBy("tree", "within")
    return held.cogroup(blocks.groupBy("tree", "block")).applyInArrow(climb, schema)


def below(layers: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The lowest of ``layers`` with subroot and path; ``roots`` has them for each tree's own root."""
    blocks = None
    for layer in reversed(layers):
        paths = layer.where(F.col("size") <= LEAVES).select("tree", "block").join(roots, "tree")
        if blocks is not None:
            parts = layer.where(F.col("size") > LEAVES).select("tree", F.col("block").alias("place"))
            paths = paths.unionByName(with_paths(parts, blocks).withColumnRenamed("place", "block"))
        blocks = saved(layer.select("tree", "block", "nodes").join(paths, ["tree", "block"]), "merkle-paths")
    return blocks


def prove(leaves: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``leaves`` with subroot, root and path, an array of steps (before, after) that ``folded`` follows.

    ``leaves`` has the string column ``digest``, a column ``group`` for the trees
    and the columns ``order`` for the order within a tree; other columns stay, but for
    their names at, part, place, run, size and tree.  Null comes first in both.  Rows that are equal in all of ``order`` and in their digest
    stand in any order, so name enough columns.  No rows give no rows.
    """
    leaves = numbered(leaves, group, [*order, "digest"], "merkle-leaves")
    layers = subtrees(leaves)
    if not layers:
        return leaves.drop("place", "size", "tree").select("*", *(F.lit(None).cast("string").alias(name) for name in ("subroot", "root")),
                                                           F.lit(None).cast(PATH).alias("path"))
    tops = reduce(DataFrame.unionByName, [layer.where(F.col("size") <= LEAVES).select(F.col("tree").alias("member"), F.col("top").alias("digest"))
                                          for layer in layers])
    tops = numbered(tops.withColumn("all", F.lit(0)), "all", ["member"], "merkle-groups")
    upper = subtrees(tops)
    root = upper[-1].first()["top"]
    ends = upper[-1].select("tree", F.lit(None).cast("string").alias("subroot"), F.lit([]).cast(PATH).alias("path"))
    groups = with_paths(tops.select("tree", "place", "member", "digest"), below(upper, ends))
    roots = groups.select(F.col("member").alias("tree"), F.col("digest").alias("subroot"), "path")
    return (with_paths(leaves.drop("size"), below(layers, roots)).drop("tree", "place")
            .select("*", F.lit(root).alias("root")))
