"""Whitening against numpy's eigenvectors, with odd vectors that the test makes up."""

from __future__ import annotations

import math

import numpy as np
import pytest

from rivulet.llm import whitening


def test_jacobi_on_the_cholesky_factor_finds_eigenvectors():
    draw = np.random.default_rng(3)
    for size, rank in ((1, 1), (5, 5), (12, 7), (33, 33)):
        points = draw.standard_normal((80, rank)) @ draw.standard_normal((rank, size)) * np.geomspace(1, 1e-4, size)
        scatter = (points - points.mean(0)).T @ (points - points.mean(0))
        components, variances = whitening.principal_components(scatter, 80)
        expected = np.linalg.eigvalsh(scatter / 80)[::-1][: len(variances)]
        assert len(variances) >= min(rank, 4) and np.allclose(variances, expected, rtol=1e-9, atol=1e-12 * expected[0])
        assert np.allclose(components @ components.T, np.eye(len(components)), atol=1e-10)
        assert np.allclose(scatter @ components.T / 80, components.T * variances, atol=1e-10 * expected[0])


def test_embeddings_of_a_table(spark, tmp_path):
    draw = np.random.default_rng(5)
    vectors = (draw.standard_normal((400, 12)) * np.geomspace(1, 0.05, 12)).astype("f4").tolist()
    rows = [(i, v, "clash") for i, v in enumerate(vectors)]
    rows += [(None, vectors[0], "x"), (7, vectors[7], "x"), (900, None, "x"), (901, [*vectors[1][:-1], None], "x"), (902, [math.nan] * 12, "x"), (903, [math.inf] * 12, "x"), (904, [1.0], "x"), (905, [], "x")]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string").repartition(4).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = whitening.embedding_components(spark, str(tmp_path)).collect()

    kept = [(i, v) for i, v, _ in rows[:402]]
    x = np.floor(np.array([v for _, v in kept], "f8") * 1024) + 100_000
    n, sums = len(x), x.sum(0)
    values, directions = np.linalg.eigh((x - sums / n).T @ (x - sums / n) / n)
    expected = np.abs((x - sums / n) @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8]))
    assert len(found) == 8 * n and {r["n"] for r in found} == {n}
    by_row = {(i, k + 1): (int((((n * x[j] - sums)) ** 2).sum()), expected[j, k]) for j, (i, _) in enumerate(kept) for k in range(8)}
    for row in found:
        deviation, size = by_row[row["vec_id"], row["component"]]
        assert row["deviation"] == deviation and abs(row["whitened"]) == pytest.approx(size, abs=1e-7)
        assert row["explained"] == pytest.approx(values[-row["component"]] / values.sum(), rel=1e-9)
        assert row["identity_error"] < 1e-9


def test_tables_without_variance(spark, tmp_path):
    schema = "vec_id long, embedding array<float>"
    for name, rows in (("none", []), ("one", [(1, [0.5, 0.25])]), ("equal", [(i, [0.5, 0.25]) for i in range(9)])):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / name / "embeddings.parquet"))
        assert whitening.embedding_components(spark, str(tmp_path / name)).count() == 0
