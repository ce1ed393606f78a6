"""Whiten embeddings: uncorrelated components of variance one, the widest first.

Entries are taken as whole numbers of 1/1024, so sums do not depend on the order
of rows.  Two passes give the covariance: one for the mean of each dimension, one
for products of what is left after taking the mean away.  Every task adds up its
own rows, so that only one small table a task is shuffled.

The centred scatter is factored by Cholesky with pivots, which stops at its rank.
One-sided Jacobi rotations then make the columns of the factor orthogonal, without
ever multiplying the factor out: squared lengths of the columns are the eigenvalues
and their directions the components, exact even for the narrow ones.

Defined results for odd rows: a vector that is null, or holds a null or non-finite
entry, is left out, as is one whose length is not the commonest (the greater of
equals); equal rows get equal results; directions without variance give no
component; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.tables import read_table, stored

COMPONENTS = 8
STEPS, SHIFT = 1024, 100_000
LARGEST = 2**63 - 1


class Whitening(NamedTuple):
    """What is needed to whiten a vector."""

    n: int
    sums: list[int]
    components: np.ndarray  # one row each
    variances: np.ndarray
    explained: np.ndarray


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T == scatter`` and as many columns as the rank; a triangle once its rows are put in pivot order."""
    left = scatter.diagonal().copy()
    least = len(left) * np.finfo(float).eps * left.max(initial=0.0)
    columns: list[np.ndarray] = []
    open_ = np.ones(len(left), bool)
    while open_.any():
        pivot = int(np.argmax(np.where(open_, left, -np.inf)))
        if left[pivot] <= least:
            break
        column = np.where(open_, scatter[:, pivot], 0.0)
        for earlier in columns:
            column = column - np.where(open_, earlier * earlier[pivot], 0.0)
        column = column / np.sqrt(left[pivot])
        column[pivot] = np.sqrt(left[pivot])
        open_[pivot] = False
        left = left - column * column
        columns.append(column)
    return np.array(columns).T.reshape(len(left), len(columns))


def orthogonal_columns(factor: np.ndarray, sweeps: int = 40) -> np.ndarray:
    """``factor`` turned by Jacobi rotations until its columns are orthogonal, the longest first.

    A round turns pairs that have no column in common all at once.
    """
    turned = factor.copy()
    count = turned.shape[1]
    players = [*range(count), *([-1] if count % 2 else [])]
    for _ in range(sweeps if count > 1 else 0):
        moved = False
        for _ in range(len(players) - 1):
            half = len(players) // 2
            pairs = np.array([p for p in zip(players[:half], players[:half - 1:-1], strict=True) if -1 not in p])
            players = [players[0], players[-1], *players[1:-1]]
            one, two = turned[:, pairs[:, 0]], turned[:, pairs[:, 1]]
            a, b, c = (one * one).sum(0), (two * two).sum(0), (one * two).sum(0)
            turn = np.abs(c) > 1e-15 * np.sqrt(a * b)
            if not turn.any():
                continue
            moved = True
            slope = (b - a) / (2 * np.where(turn, c, 1.0))
            tangent = np.where(turn, np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1.0, slope)), 0.0)
            cosine = 1 / np.hypot(1.0, tangent)
            turned[:, pairs[:, 0]], turned[:, pairs[:, 1]] = cosine * (one - tangent * two), cosine * (two + tangent * one)
        if not moved:
            break
    return turned[:, np.argsort(-(turned * turned).sum(0), kind="stable")]


def principal_components(scatter: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit eigenvectors of the covariance ``scatter / n`` as rows, and its eigenvalues, the greatest first."""
    turned = orthogonal_columns(pivoted_cholesky(scatter))
    lengths = np.sqrt((turned * turned).sum(0))
    components = (turned / lengths).T
    signs = np.sign(components[np.arange(len(components)), np.abs(components).argmax(1)]) if len(components) else np.ones(0)
    return components * signs[:, None], lengths**2 / n


def _points(batch: pa.RecordBatch) -> np.ndarray:
    """Vectors of a batch in whole steps; exact as floating-point numbers."""
    column = batch.column("vector")
    return np.floor(column.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1) * STEPS) + SHIFT


def _added(rows: DataFrame, totals) -> dict[int, float]:
    """Sums over all rows of ``totals`` of a batch; as many values as it has entries pass through the driver."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                some = totals(batch)
                total = some if total is None else total + some
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), pa.array(total, pa.float64())], ["place", "total"])

    summed = rows.mapInArrow(add, "place int, total double").groupBy("place").agg(F.sum("total").alias("total"))
    return {r["place"]: r["total"] for r in summed.collect()}


def _values(found: dict[int, float]) -> np.ndarray:
    return np.array([found[i] for i in range(len(found))])


def usable_vectors(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(id, vector) of rows whose vector is whole, finite and as long as most others, stored."""
    whole = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = stored(embeddings.filter(whole).select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector")), "whole-vectors")
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.filter(F.size("vector") == (lengths["length"] if lengths else 0))


def fit_whitening(vectors: DataFrame, most: int = COMPONENTS) -> Whitening:
    """Mean and at most ``most`` components of all ``vectors`` (id, vector)."""
    sums = _values(_added(vectors, lambda batch: np.append(_points(batch).sum(0), batch.num_rows)))
    if len(sums) < 2:
        return Whitening(0, [], np.empty((0, 0)), np.empty(0), np.empty(0))
    n, sums = int(sums[-1]), [int(s) for s in sums[:-1]]
    centre = np.rint(np.array(sums) / n)

    def products(batch: pa.RecordBatch) -> np.ndarray:
        rest = _points(batch) - centre
        return np.append(rest.T @ rest, rest.sum(0))

    found = _values(_added(vectors, products))
    size = len(sums)
    # the whole-numbered centre is up to a half away from the mean, which is put right here
    away = found[size * size :]
    scatter = found[: size * size].reshape(size, size) - np.outer(away, away) / n
    components, variances = principal_components(scatter, n)
    return Whitening(n, sums, components[:most], variances[:most], variances[:most] * n / max(scatter.trace(), 1e-300))


def whitened_vectors(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """(id, deviation, whitened) of each vector.

    ``deviation`` is the exact sum of squares of n times the vector less the sums
    of all vectors; it is null where that is beyond a 64-bit number.
    """
    centre = np.rint(np.array(fitted.sums) / max(fitted.n, 1))
    offset = np.array([fitted.n * int(c) - s for c, s in zip(centre, fitted.sums, strict=True)], np.int64)
    scaled = (fitted.components / np.sqrt(fitted.variances)[:, None]).T
    n, constant = fitted.n, sum(int(o) ** 2 for o in offset)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rest = _points(batch) - centre
                whole = rest.astype(np.int64)
                squares, mixed = (whole * whole).sum(1).tolist(), (whole @ offset).tolist()
                exact = [n * n * a + 2 * n * b + constant for a, b in zip(squares, mixed, strict=True)]
                deviation = pa.array([e if e <= LARGEST else None for e in exact], pa.int64())
                values = (rest + offset / n) @ scaled
                yield pa.RecordBatch.from_arrays([batch.column("id"), deviation, pa.array(list(values), pa.list_(pa.float64()))], ["id", "deviation", "whitened"])

    return vectors.mapInArrow(whiten, f"id {vectors.schema['id'].dataType.simpleString()}, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame, n: int, size: int) -> float:
    """Largest difference between the covariance of the ``whitened`` column and the identity."""

    def values(batch: pa.RecordBatch) -> np.ndarray:
        return batch.column("whitened").flatten().to_numpy().reshape(batch.num_rows, size)

    if not size:
        return 0.0
    mean = _values(_added(whitened, lambda batch: values(batch).sum(0))) / n

    def products(batch: pa.RecordBatch) -> np.ndarray:
        rest = values(batch) - mean
        return (rest.T @ rest).ravel()

    return float(np.abs(_values(_added(whitened, products)).reshape(size, size) / n - np.eye(size)).max())


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on each of the widest whitened components, with the share of variance that each explains."""
    vectors = usable_vectors(read_table(spark, tables_dir, "embeddings"))
    fitted = fit_whitening(vectors)
    whitened = stored(whitened_vectors(vectors, fitted), "whitened-vectors")
    error = identity_error(whitened, fitted.n, len(fitted.variances))
    explained = F.array(*map(F.lit, map(float, fitted.explained))).cast("array<double>")
    placed = whitened.select(F.col("id").alias("vec_id"), "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return placed.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )
