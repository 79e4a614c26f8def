"""Principal components and whitening of embeddings by Chebyshev-filtered subspace iteration.

The covariance matrix V is never built.  Each pass over the vectors multiplies V with a thin
block Q, as centred X'(XQ) summed over partitions.  A Chebyshev polynomial of V, applied pass by
pass, damps the part of the spectrum below the block; QR and a Rayleigh-Ritz step then give the
leading eigenpairs, until their residuals certify them.  The driver only holds such blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoscope.llm.tables import stored

TOLERANCE = 1e-13
MAX_DEGREE = 16
MAX_GROWTH = 1e10
MAX_ROUNDS = 100
# Larger levels could overflow when multiplied by the number of vectors.
LARGEST = float(1 << 31)
NEGLIGIBLE = 1e-12


def levels(vector: Column, steps: int = 64, offset: int = 1_000_000) -> Column:
    """Each entry c as the whole number floor(steps * c) + offset; null for unusable vectors.

    A vector is unusable if it is null or empty, or if an entry is null, not finite or too
    large for its level to be computed with.
    """
    scaled = F.transform(vector.cast("array<double>"), lambda c: F.floor(c * steps) + offset)
    usable = F.forall(vector.cast("array<double>"), lambda c: F.coalesce(
        ~F.isnan(c) & (F.abs(c * steps) < LARGEST), F.lit(False)))
    return F.when(usable & (F.size(vector) > 0), scaled)


@dataclass(frozen=True)
class Whitening:
    """Principal components of a list of whole-number vectors.

    ``n`` vectors with sums ``sums`` were fitted.  ``components`` holds one unit vector in each
    column, ``variances`` their eigenvalues, ``trace`` the variance over all dimensions, and
    ``identity_error`` the largest entry of the whitened covariance minus the identity.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    trace: float
    identity_error: float


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _by_dimension(points: DataFrame, part, width: int, kind: str) -> np.ndarray:
    """The sum over all batches of ``part(rows)``, an array with one row for each dimension."""
    names = [f"c{i}" for i in range(width)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                one = part(_matrix(batch.column(0)))
                total = one if total is None else total + one
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total), dtype=np.int32)), *map(pa.array, total.T)],
                names=["i", *names])

    sums = points.mapInArrow(run, ", ".join(["i int", *[f"{c} {kind}" for c in names]]))
    rows = sums.groupBy("i").agg(*[F.sum(c).alias(c) for c in names]).collect()
    return np.array([r[1:] for r in sorted(rows)])


def fit_whitening(points: DataFrame, components: int = 16, seed: int = 5) -> Whitening | None:
    """The leading principal components of ``points`` (x array<long>, all of one length).

    Every row counts once.  Components whose variance is negligible beside the trace are left
    out, so there may be fewer than asked for, or none; without any points the result is None.
    Components of equal variance are an arbitrary basis of their space.  Raises RuntimeError if
    the components can't be certified.
    """
    points = points.select("x")
    first = _by_dimension(points, lambda x: np.stack(
        [x.sum(axis=0), np.full(x.shape[1], len(x))], axis=1), 2, "long")
    if not len(first):
        return None
    sums, n = first[:, 0], int(first[0, 1])

    whole, rest = np.divmod(sums, n)

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - rest / n

    def times(block: np.ndarray) -> np.ndarray:
        """V times ``block``: one pass over the vectors."""

        def part(x: np.ndarray) -> np.ndarray:
            x = centred(x)
            return x.T @ (x @ block)

        return _by_dimension(points, part, block.shape[1], "double") / n

    trace = float(_by_dimension(points, lambda x: (centred(x) ** 2).sum(axis=0)[:, None], 1,
                                "double").sum() / n)
    size = min(len(sums), 2 * components)
    count = min(len(sums), components)
    block = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(sums), size)))[0]
    best = np.inf
    for _ in range(MAX_ROUNDS):
        # Rayleigh-Ritz: the best eigenpairs within the block.
        product = times(block)
        inner = block.T @ product
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        worst = np.linalg.norm(product - block * values, axis=0)[:count].max()
        if worst <= TOLERANCE * trace or (worst <= 100 * TOLERANCE * trace and worst > best / 2):
            break
        best = min(best, worst)
        block = np.linalg.qr(_damped(times, block, values))[0]
    else:
        raise RuntimeError(f"components not certified: residual {worst:.2g} of {trace:.2g}")
    count = int((values[:count] > NEGLIGIBLE * trace).sum())
    block, values = block[:, :count], values[:count]
    error = 0.0
    if count:
        scaled = block / np.sqrt(values)
        error = float(np.abs(scaled.T @ times(scaled) - np.eye(count)).max())
    return Whitening(n, sums, block, values, trace, error)


def _damped(times, block: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A Chebyshev polynomial of V times ``block``, small on [0, the least of ``values``].

    V has no negative eigenvalues, so this covers all that the block leaves out.  The degree is
    chosen so that no direction outgrows the others beyond double precision.
    """
    half = max(values[-1], NEGLIGIBLE * values[0]) / 2
    growth = np.arccosh(max(values[0] / half - 1, 1 + 1e-9))
    degree = int(np.clip(np.log(MAX_GROWTH) / growth, 1, MAX_DEGREE))
    before, now = block, times(block) / half - block
    for _ in range(degree - 1):
        before, now = now, 2 * (times(now) / half - now) - before
    return now


def whiten(rows: DataFrame, fitted: Whitening | None) -> DataFrame:
    """``rows`` (id, x) with ``deviation`` and ``whitened``, in place of ``x``.

    ``whitened`` projects x minus the mean on each component, over its standard deviation.
    ``deviation`` is the sum over dimensions of (n * x - sum)^2, exact; null if it exceeds a long.
    """
    kinds = "id long, deviation long, whitened array<double>"
    if fitted is None:
        return rows.sparkSession.createDataFrame([], kinds)
    n, sums = fitted.n, fitted.sums
    whole, rest = np.divmod(sums, n)
    scaled = fitted.components / np.sqrt(fitted.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            far = n * (_matrix(batch.column(1)) - whole) - rest
            if np.abs(far).max() < 2 ** 31 / np.sqrt(len(sums)):
                deviation = (far ** 2).sum(axis=1).tolist()
            else:
                deviation = [sum(v * v for v in row) for row in far.tolist()]
            out = (far / n) @ scaled
            offsets = np.arange(len(out) + 1, dtype=np.int32) * out.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0),
                 pa.array([d if d < 1 << 63 else None for d in deviation], pa.int64()),
                 pa.ListArray.from_arrays(offsets, out.ravel())],
                names=["id", "deviation", "whitened"])

    return rows.select("id", "x").mapInArrow(run, kinds)


def whitened_components(vectors: DataFrame, *, id_col: str = "vec_id",
                        vector_col: str = "embedding", components: int = 16) -> DataFrame:
    """A row for each usable vector and component: id, component, n, deviation, whitened,
    explained, identity_error.

    Vectors are compared by their ``levels``.  The components are those of the covariance over
    each distinct vector once, numbered from 1 by falling variance; ``explained`` is their share
    of it.  Unusable vectors have no rows.  Of vectors of different lengths only the most common
    length is used, on a tie the longest.  Repeated rows each come back; ids may be null and must
    be whole numbers.  If all vectors are equal there are no components and no rows.
    """
    rows = stored(vectors.select(F.col(id_col).cast("long").alias("id"),
                                 levels(F.col(vector_col)).alias("x")).where("x is not null"))
    size = F.size("x")
    lengths = rows.groupBy(size.alias("size")).agg(F.count("*").alias("n"))
    common = lengths.orderBy(F.desc("n"), F.desc("size")).limit(1).collect()
    rows = rows.where(size == (common[0]["size"] if common else 0))
    fitted = fit_whitening(stored(rows.select("x").distinct()), components)
    shares = fitted.variances / fitted.trace if fitted is not None and fitted.trace else []
    share = F.array(*[F.lit(float(s)) for s in shares]).cast("array<double>")
    return (whiten(rows, fitted)
            .select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select(F.col("id").alias(id_col), (F.col("at") + 1).alias("component"),
                    F.lit(fitted.n if fitted else 0).cast("long").alias("n"), "deviation",
                    "whitened", F.get(share, F.col("at")).alias("explained"),
                    F.lit(fitted.identity_error if fitted else 0.0).alias("identity_error")))
