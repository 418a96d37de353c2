"""Whiten embeddings: project them on the strongest components of their covariance, each scaled to variance one.

The components come from Chebyshev-filtered subspace iteration (Zhou, Saad, Tiago and Chelikowsky,
*Self-consistent-field calculations using Chebyshev-filtered subspace iteration*, 2006). The covariance is
never built: each step multiplies a few vectors by it in one pass over the table, tasks send sums of the
size of those vectors, and a polynomial of the covariance damps the part of the spectrum that isn't wanted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footreach.session import cut_lineage

#: Entries are counted in steps of 1/64.
STEPS = 64

#: Larger entries, in size, have no exact count of steps.
LARGEST = float(2**46)

#: Tasks that add up the sums of all others before the driver sees them.
ADDERS = 4

#: Vectors beside the wanted ones in the iterated subspace, and the degree of the filter.
SPARE, DEGREE = 16, 12


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _summed(rows: DataFrame, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``work`` over all vectors, given to it in blocks."""

    def add(made: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for part in made:
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()]), pa.array([total.shape])], names=["sums", "shape"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from add(work(_matrix(batch.column(0)).astype(float)) for batch in batches if len(batch))

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from add(np.reshape(row["sums"], row["shape"]) for batch in batches for row in batch.to_pylist())

    schema = "sums array<double>, shape array<bigint>"
    parts = rows.select("x").mapInArrow(first, schema).repartition(ADDERS).mapInArrow(again, schema).collect()
    return sum(np.reshape(part["sums"], part["shape"]) for part in parts)


def _lowest(times: Callable[[np.ndarray], np.ndarray], size: int, steps: int = 10) -> float:
    """A bound below the smallest eigenvalue, from a few Lanczos steps."""
    basis = [np.random.default_rng(1).standard_normal(size)]
    basis[0] /= np.linalg.norm(basis[0])
    diagonal, beside = [], []
    for _ in range(min(steps, size)):
        made = times(basis[-1][:, None])[:, 0]
        diagonal.append(basis[-1] @ made)
        known = np.array(basis)
        made -= known.T @ (known @ made)
        made -= known.T @ (known @ made)
        beside.append(np.linalg.norm(made))
        if beside[-1] <= 1e-12 * max(map(abs, diagonal)):
            break
        basis.append(made / beside[-1])
    ritz = np.linalg.eigvalsh(np.diag(diagonal) + np.diag(beside[: len(diagonal) - 1], 1) + np.diag(beside[: len(diagonal) - 1], -1))
    return max(0.0, ritz[0] - beside[-1])


def strongest(times: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a covariance and their unit vectors, as columns.

    ``times`` multiplies the covariance by the columns of a matrix. Rounds go on until what is left of each
    eigenvector's equation is as small as rounding allows; an error is raised if that is never reached.
    """
    block = min(size, wanted + SPARE)
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((size, block)))[0]
    low = _lowest(times, size) if block < size else 0.0
    before = np.inf
    for _ in range(rounds):
        made = times(basis)
        values, turn = np.linalg.eigh((basis.T @ made + made.T @ basis) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, made = basis @ turn, made @ turn
        top = max(values[0], np.finfo(float).tiny)
        off = np.linalg.norm(made - basis * values, axis=0)[:wanted].max() / top
        if off <= 1e-14 or (off <= 1e-11 and off > before / 10):
            return values[:wanted], basis[:, :wanted]
        before = off
        low = min(low, max(values[-1], 0.0))
        middle, half = (values[-1] + low) / 2, max((values[-1] - low) / 2, 1e-9 * top)
        first = scale = half / (top - middle)
        last, current = basis, (made - middle * basis) * (scale / half)
        for _ in range(DEGREE - 1):
            following = 1 / (2 / first - scale)
            last, current = current, 2 * following / half * (times(current) - middle * current) - scale * following * last
            scale = following
        basis = np.linalg.qr(current)[0]
    raise ArithmeticError(f"components not found in {rounds} rounds")


@dataclass(frozen=True)
class Whitening:
    """What turns a vector into its whitened components, and how well they fit the vectors it was made from."""

    count: int
    sums: list[int]
    values: np.ndarray
    axes: np.ndarray
    total_variance: float
    identity_error: float


def countable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the entries in steps of 1/64 rounded down, written as a table.

    Vectors that are null, or hold null, infinite, NaN or (beyond 2^46) uncountable entries, are left out. So
    are those whose length isn't the most frequent one (of equally frequent lengths, the greatest).
    """
    wrong = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) >= LARGEST))
    good = vectors.where(F.col("embedding").isNotNull()).where(~wrong & (F.size("embedding") > 0))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS))
    rows = cut_lineage(good.select("vec_id", steps.alias("x")))
    lengths = rows.groupBy(F.size("x").alias("length")).count()
    usual = lengths.agg(F.max_by("length", F.struct("count", "length"))).first()[0]
    return rows.where(F.size("x") == F.lit(usual))


def fit(rows: DataFrame, components: int = 32) -> Whitening | None:
    """Find up to ``components`` components of the vectors ``x``; None if there are no vectors.

    Components without variance (as when vectors are fewer than components, or all alike) are left out.
    """
    size = rows.select(F.max(F.size("x"))).first()[0]
    if not size:
        return None
    count, *sums = rows.agg(F.count("*"), *(F.sum(F.get("x", F.lit(i))) for i in range(size))).first()
    mean = np.array([s / count for s in sums])
    total = float(_summed(rows, lambda x: ((x - mean) ** 2).sum(axis=0)).sum()) / count

    def times(vectors: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ vectors)

        return _summed(rows, product) / count

    values, axes = strongest(times, size, min(components, size)) if total else (np.zeros(0), np.zeros((size, 0)))
    real = values > 1e-12 * total
    values, axes = values[real], axes[:, real]
    scaled = axes / np.sqrt(values)

    def outer(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ scaled
        return white.T @ white

    error = np.abs(_summed(rows, outer) / count - np.eye(len(values))).max() if len(values) else 0.0
    return Whitening(count, sums, values, axes, total, float(error))


def _deviations(x: np.ndarray, count: int, sums: list[int]) -> pa.Array:
    """Exact sums of ``(count * x - sum)^2`` over each row; null where one exceeds 64 bits."""
    bound = count * int(np.abs(x).max(initial=0)) + max(map(abs, sums))
    kind = np.int64 if x.shape[1] * bound**2 < 2**63 else object
    made = ((count * x.astype(kind) - np.array(sums, kind)) ** 2).sum(axis=1)
    return pa.array([int(v) if v < 2**63 else None for v in made], pa.int64())


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """One row for each usable vector of ``vectors`` (``vec_id``, ``embedding``) and component.

    Returns ``vec_id``; ``component``, from 1 by falling variance; ``n``, the number of vectors; ``deviation``,
    the vector's exact squared distance from the mean, in steps and times ``n`` squared; ``whitened``;
    ``explained``, the component's share of all variance; ``identity_error``, how far the whitened vectors'
    covariance is from the identity at most. ``countable`` says which vectors are usable. Repeated rows count
    and come back each by itself; null ids stay. A table without usable vectors gives no rows.
    """
    rows = countable(vectors)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    found = fit(rows, components)
    if found is None:
        return vectors.sparkSession.createDataFrame([], schema)
    mean = np.array([s / found.count for s in found.sums])
    scaled, explained = found.axes / np.sqrt(found.values), found.values / (found.total_variance or 1.0)
    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x, k = _matrix(batch.column(1)), len(found.values)
            each = np.repeat(np.arange(len(x)), k)
            columns = [
                batch.column(0).take(pa.array(each)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), found.count)),
                _deviations(x, found.count, found.sums).take(pa.array(each)),
                pa.array(((x - mean) @ scaled).ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(each), found.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return rows.select("vec_id", "x").mapInArrow(project, schema)
