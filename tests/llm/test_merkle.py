"""The Merkle manifest against a tree built row by row."""

from __future__ import annotations

import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlake.llm import merkle, queries

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, digest string, tree int"


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def plain_tree(row):
    """The root over digests, and each one's siblings before and after it, level by level."""
    paths, at = [[] for _ in row], [*range(len(row))]
    while len(row) > 1:
        for leaf, place in enumerate(at):
            first = place - place % 3
            paths[leaf].append(("".join(row[first:place]), "".join(row[place + 1:first + 3])))
            at[leaf] = place // 3
        row = [digest(*row[start:start + 3]) for start in range(0, len(row), 3)]
    return row[0], paths


def leaf(row, text):
    values = (row["doc_id"], row["source"], row["lang"], row["n_chars"], text)
    return digest(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in values))


def fold(node, path):
    for before, after in path:
        node = digest(before, node, after)
    return node


@pytest.mark.parametrize("levels", range(1, 8))
def test_every_node_has_its_own_address(levels):
    found = np.concatenate([merkle.address(levels, depth, np.arange(3 ** depth)) for depth in range(levels)])
    assert sorted(found.tolist()) == [*range(merkle.tree_size(levels))]


def test_halves_of_a_stored_tree_are_stored_trees():
    """Four levels: the upper two first, then nine lower trees, each in one piece."""
    assert merkle.address(4, 1, np.arange(3)).tolist() == [1, 2, 3]
    assert merkle.address(4, 2, np.arange(9)).tolist() == [*range(4, 40, 4)]
    assert merkle.address(4, 3, np.arange(6)).tolist() == [5, 6, 7, 9, 10, 11]


def test_proofs_equal_those_of_a_plain_tree(spark, tmp_path):
    """One source with more leaves than a stored subtree, a null source, a lone leaf, nulls, and columns with names in use."""
    rows = [(number, f"line {number}\nend" if number % 3 else None, "en", "large", number, "x", 1) for number in range(-5, 1600)]
    rows += [(5000, "only\none", None, None, None, "x", 2), (5001, "", "de", "ä", 0, "x", 3), (5002, "z\n", "de", "b", 2, None, None),
             (5003, "漢\n字", "de", "b", 3, None, None)]
    spark.createDataFrame(rows, COLUMNS).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    documents = spark.createDataFrame(rows, COLUMNS).collect()
    trees = [[row for row in documents if row["source"] == source] for source in (None, "b", "large", "ä")]
    roots = [plain_tree([leaf(row, row["text"]) for row in tree]) for tree in trees]
    root, upper = plain_tree([root for root, _ in roots])
    expected = {}
    for tree, (subroot, paths), onward in zip(trees, roots, upper):
        for row, path in zip(tree, paths):
            path, text = path + onward, row["text"]
            if zlib.crc32(str(row["doc_id"]).encode()) % 2 == 0 and text is not None:
                text = text.replace("\n", "")
            again = fold(leaf(row, text), path)
            expected[row["doc_id"]] = (leaf(row, row["text"]), subroot, root, digest(*(a + b for a, b in path)), again, again == root)
    found = queries.document_proofs(spark, str(tmp_path)).collect()
    assert {row["doc_id"]: tuple(row)[1:] for row in found} == expected
    assert {row["verified"] for row in found} == {True, False}


def test_repeated_rows_and_null_keys_are_proven_and_empty_tables_stay_empty(spark):
    rows = [(None, 1), (None, 1), ("a", None), ("a", None), ("a", 2)]
    leaves = spark.createDataFrame(rows, "name string, number int").withColumn("digest", F.sha2(F.coalesce("name", F.lit("")), 256))
    found = merkle.prove(leaves, "name", ["number"]).withColumn("again", merkle.folded(F.col("digest"), F.col("path")))
    assert found.where("again = root").count() == 5 and found.select("root").distinct().count() == 1
    assert merkle.prove(leaves.where("false"), "name", ["number"]).count() == 0


def test_a_single_row_is_its_own_root(spark):
    found = merkle.prove(spark.createDataFrame([("a", 1, "d" * 64)], "name string, number int, digest string"), "name", ["number"]).first()
    assert (found["subroot"], found["root"], found["path"]) == ("d" * 64, "d" * 64, [])
