"""Whitening against numpy's own eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest

from revlake.llm import queries, whitening

SCHEMA = "vec_id long, embedding array<float>, x string, component int"


@pytest.mark.parametrize("size", [1, 2, 3, 7, 40])
def test_leading_components_equal_those_of_the_whole_decomposition(size):
    chance = np.random.default_rng(size)
    matrix = np.cov(chance.normal(size=(3 * size + 2, size)).T).reshape(size, size)
    values, vectors = whitening.leading_components(matrix, 4)
    expected, whole = np.linalg.eigh(matrix)
    assert np.allclose(values, expected[::-1][:4], rtol=1e-12)
    assert np.allclose(np.abs(np.sum(vectors.T * whole[:, ::-1][:, :4], axis=0)), 1, atol=1e-12)


@pytest.mark.parametrize("spread", [[3, 3, 3, 1, 1, 0], [2, 2 - 1e-9, 2 - 2e-9, 2 - 1e-5, 1, 0], [0] * 5, [1, 0, 0, 0, 0]])
def test_equal_and_close_eigenvalues_have_vectors_at_right_angles(spread):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(spread), len(spread))))[0]
    for matrix in (np.diag(spread).astype(float), turn @ np.diag(spread) @ turn.T):
        values, vectors = whitening.leading_components(matrix, 4)
        assert np.allclose(values, sorted(spread, reverse=True)[:4], atol=1e-13)
        assert np.allclose(vectors @ vectors.T, np.eye(4), atol=1e-12)
        assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12)


def test_every_usable_vector_is_projected(spark, tmp_path):
    """Copies, nulls, broken entries, an empty vector, and columns with names in use."""
    chance = np.random.default_rng(2)
    usable = (chance.normal(size=(60, 6)) * [3, 2.5, 2, 1, .5, .2]).astype("float32").tolist()
    usable += usable[:9] * 3
    broken = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [float("-inf")] + [1.0] * 5]
    rows = [(number, vector, "y", 7) for number, vector in enumerate([*usable, *broken])]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.whitened_embeddings(spark, str(tmp_path)).orderBy("vec_id", "component").toPandas()

    grid = np.floor(256 * np.array(usable, float)).astype(int)
    fitted = np.unique(grid, axis=0)
    count, sums = len(fitted), fitted.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    expected = (grid - sums / count) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert found["component"].tolist() == [1, 2, 3, 4] * len(usable) and (found["n"] == count).all()
    assert np.allclose(np.abs(found["whitened"].to_numpy().reshape(-1, 4)), np.abs(expected), atol=1e-10)
    assert found["deviation"].tolist() == np.repeat(((count * grid - sums) ** 2).sum(1), 4).tolist()
    assert np.allclose(found["explained"][:4], values[::-1][:4] / values.sum())
    assert found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-9


def test_tables_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (None, [1.0, 2.0])], "vec_id long, embedding array<double>")
    found = whitening.whiten(same).collect()
    assert len(found) == 6 and {(row["n"], row["deviation"], row["whitened"]) for row in found} == {(1, 0, None)}
    assert whitening.whiten(same.where("false")).count() == 0


def test_sums_of_large_entries_are_exact(spark):
    rows = spark.createDataFrame([(number, [float(2 ** 50), float(number)]) for number in range(8)], "vec_id long, embedding array<double>")
    found = whitening.whiten(rows, components=1).orderBy("vec_id").collect()
    assert [row["deviation"] for row in found] == [(8 * 256 * number - 256 * 28) ** 2 for number in range(8)]
