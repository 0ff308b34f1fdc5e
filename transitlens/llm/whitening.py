"""Embedding whitening: components of equal variance and no correlation.

Entries become fixed-point integers first, so all sums are exact and the result
does not depend on how the rows are partitioned.  Tasks add up the products of
the centred entries; only one matrix for every few dozen tasks reaches the
driver.  The covariance is factored by a Cholesky decomposition with pivoting,
and one-sided Jacobi rotations of the factor's columns make them orthogonal:
their squared norms are the variances and their directions the components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Scaled entries are held to this size.
_LARGEST = float(1 << 40)


def fixed_point(column, scale: float, shift: int) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """The usable vectors of an Arrow list column as integers.

    Returns, by number of dimensions, the rows that have that many and their
    entries ``floor(scale * c) + shift``.  Vectors that are null or empty, or hold
    null or non-finite entries, are left out.
    """
    length = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    at = np.concatenate([[0], np.cumsum(length)])
    entries = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    found = {}
    for dims in np.unique(length[length > 0]).tolist():
        rows = np.flatnonzero(length == dims)
        values = entries if len(rows) * dims == len(entries) else entries[at[rows][:, None] + np.arange(dims)]
        values = values.reshape(-1, dims)
        usable = np.isfinite(values).all(axis=1)
        if usable.any():
            scaled = np.floor(np.clip(values[usable] * scale, -_LARGEST, _LARGEST))
            found[dims] = rows[usable], scaled.astype(np.int64) + shift
    return found


def _summed(sums: DataFrame, kind) -> DataFrame:
    """Adds up ``n`` and ``total`` (values of ``kind`` as bytes) per ``dims`` within each partition."""
    def add(batches):
        totals = {}
        for batch in batches:
            for dims, n, total in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                count, so_far = totals.get(dims, (0, 0))
                totals[dims] = count + n, so_far + np.frombuffer(total, kind)
        for dims, (n, total) in totals.items():
            yield pa.RecordBatch.from_pylist([{"dims": dims, "n": n, "total": total.tobytes()}], schema=_SUMS)

    return sums.mapInArrow(add, "dims int, n long, total binary")


_SUMS = pa.schema([("dims", pa.int32()), ("n", pa.int64()), ("total", pa.binary())])


def _collected(sums: DataFrame, kind) -> dict[int, tuple[int, np.ndarray]]:
    """All partial sums by ``dims``, as exact Python integers.

    They meet in partitions first, so the driver gets one for many tasks.
    """
    dealt = _summed(sums, kind).withColumn("task", F.spark_partition_id()).repartition("task").drop("task")
    totals = {}
    for row in _summed(dealt, kind).collect():
        values = np.array([int(v) for v in np.frombuffer(row.total, kind).tolist()], dtype=object)
        n, so_far = totals.get(row.dims, (0, 0))
        totals[row.dims] = n + row.n, so_far + values
    return totals


def _sums(vectors: DataFrame, scale: float, shift: int) -> DataFrame:
    def add(batches):
        for batch in batches:
            for dims, (_, x) in fixed_point(batch.column(0), scale, shift).items():
                yield pa.RecordBatch.from_pylist([{"dims": dims, "n": len(x), "total": x.sum(axis=0).tobytes()}], schema=_SUMS)

    return vectors.mapInArrow(add, "dims int, n long, total binary")


def _products(vectors: DataFrame, scale: float, shift: int, centre: np.ndarray) -> DataFrame:
    def add(batches):
        for batch in batches:
            if (found := fixed_point(batch.column(0), scale, shift).get(len(centre))) is None:
                continue
            x = (found[1] - centre).astype(np.float64)
            yield pa.RecordBatch.from_pylist([{"dims": len(centre), "n": len(x), "total": (x.T @ x).tobytes()}], schema=_SUMS)

    return vectors.mapInArrow(add, "dims int, n long, total binary")


def pivoted_cholesky(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``factor, order`` with ``factor @ factor.T`` equal to ``a[order][:, order]``.

    The largest remaining diagonal entry leads each step; columns end where it is
    lost in rounding, so a matrix of lower rank gets fewer of them.
    """
    a, d = a.copy(), len(a)
    order, factor = np.arange(d), np.zeros((d, d))
    least = d * np.finfo(float).eps * max(float(a.diagonal().max(initial=0)), 0.0)
    for k in range(d):
        lead = k + int(np.argmax(a.diagonal()[k:]))
        if not a[lead, lead] > least:
            return factor[:, :k], order
        swap = [k, lead], [lead, k]
        a[swap[0]] = a[swap[1]]
        a[:, swap[0]] = a[:, swap[1]]
        factor[swap[0]], order[swap[0]] = factor[swap[1]], order[swap[1]]
        factor[k:, k] = a[k:, k] / np.sqrt(a[k, k])
        a[k + 1:, k + 1:] -= np.outer(factor[k + 1:, k], factor[k + 1:, k])
    return factor, order


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotates pairs of columns until all are orthogonal to double precision.

    Every step turns disjoint pairs at once; a sweep meets each pair once.
    """
    columns = factor.T.copy()
    n = len(columns)
    ring = np.arange(n + n % 2)
    for _ in range(sweeps):
        turned = False
        for _ in range(len(ring) - 1):
            half = len(ring) // 2
            i, j = ring[:half], ring[:half - 1:-1]
            i, j = i[(i < n) & (j < n)], j[(i < n) & (j < n)]
            a, b = columns[i], columns[j]
            aa, bb, ab = (np.einsum("ij,ij->i", x, y) for x, y in ((a, a), (b, b), (a, b)))
            off = np.abs(ab) > 1e-15 * np.sqrt(aa * bb)
            if off.any():
                turned = True
                i, j, a, b = i[off], j[off], a[off], b[off]
                zeta = (bb[off] - aa[off]) / (2 * ab[off])
                tan = np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta))
                cos = 1 / np.hypot(1, tan)
                columns[i] = cos[:, None] * (a - tan[:, None] * b)
                columns[j] = cos[:, None] * (b + tan[:, None] * a)
            ring = np.concatenate([ring[:1], ring[-1:], ring[1:-1]])
        if not turned:
            break
    return columns.T


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Variances, falling, and unit components (as rows) of a covariance matrix; those without variance are left out."""
    factor, order = pivoted_cholesky(covariance)
    columns = orthogonal_columns(factor)
    variance = np.einsum("ij,ij->j", columns, columns)
    first = np.argsort(-variance, kind="stable")
    found = np.zeros((len(first), len(covariance)))
    found[:, order] = (columns[:, first] / np.sqrt(variance[first])).T
    lead = np.abs(found).argmax(axis=1)
    return variance[first], found * np.sign(found[np.arange(len(found)), lead])[:, None]


def whiten(vectors: DataFrame, components: int = 32, scale: float = 64.0, shift: int = 1_000_000,
           id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, n, deviation, whitened, explained, identity_error`` of each usable vector.

    Entries count as ``floor(scale * c) + shift``, at most 2**40 in size before
    the shift.  ``whitened`` is the vector's place along the first ``components``
    components, each with variance 1 over all ``n`` vectors; ``explained`` is each
    component's share of the variance.  ``deviation`` is the exact sum over the
    dimensions of ``(n * x - sum) ** 2``.  ``identity_error`` is the largest
    difference between the covariance of ``whitened`` and the identity.

    Null vectors and those with null or non-finite entries are dropped.  Where
    lengths differ, vectors of the most frequent one stay, of two equally frequent
    ones the longer.  Components without variance are left out, so equal vectors,
    or a single one, have empty arrays.  Repeated rows count each time; an empty table gives no
    rows.  Other columns are not read.
    """
    picked = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    entries = picked.select("vector")
    schema = ("vec_id long, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, "
              "identity_error double")
    totals = _collected(_sums(entries, scale, shift), np.int64)
    if not totals:
        return picked.sparkSession.createDataFrame([], schema)
    dims, (n, total) = max(totals.items(), key=lambda t: (t[1][0], t[0]))
    centre = np.array([t // n for t in total], dtype=np.int64)
    rest = total - n * centre.astype(object)
    products = _collected(_products(entries, scale, shift, centre), np.float64)[dims][1].reshape(dims, dims)
    # The whole centre was taken off before multiplying; what is left of the mean is less than 1.
    covariance = ((n * products - np.outer(rest, rest)) / (n * n)).astype(np.float64)
    variance, found = principal_components(covariance)
    variance, found = variance[:components], found[:components]
    turn = found / np.sqrt(variance)[:, None]
    explained = (variance / covariance.trace()).tolist() if len(variance) else []
    error = float(np.abs(turn @ covariance @ turn.T - np.eye(len(turn))).max(initial=0))
    mean_rest = (rest / n).astype(np.float64)

    def project(batches):
        for batch in batches:
            if (usable := fixed_point(batch.column(1), scale, shift).get(dims)) is None:
                continue
            rows, x = usable
            x = x - centre
            placed = (x - mean_rest) @ turn.T
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows)), pa.array(np.full(len(rows), n)),
                pa.array(_deviation(x, n, rest), pa.decimal128(38, 0)),
                pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * len(turn), placed.ravel()),
                pa.array([explained] * len(rows), pa.list_(pa.float64())), pa.array(np.full(len(rows), error)),
            ], names=["vec_id", "n", "deviation", "whitened", "explained", "identity_error"])

    return picked.mapInArrow(project, schema)


def _deviation(x: np.ndarray, n: int, rest: np.ndarray) -> list[int]:
    """The exact sum over the dimensions of ``(n * x - rest) ** 2`` for each row."""
    largest = int(np.abs(x).max(initial=0))
    kind = np.int64 if x.shape[1] * largest * max(largest, n) < 1 << 63 else object
    x, constant = x.astype(kind), int((rest * rest).sum())
    return [n * n * s - 2 * n * m + constant
            for s, m in zip((x * x).sum(axis=1).tolist(), (x @ rest.astype(kind)).tolist(), strict=True)]
