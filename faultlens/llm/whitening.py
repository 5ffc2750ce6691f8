"""PCA whitening of embeddings using shifted CholeskyQR.

Forming a covariance matrix squares the data's condition number, so small eigenvalues are lost to
rounding error. Instead, each pass solves the centred rows against the triangular factors computed
so far and aggregates only the Gram matrix of the result. A small diagonal shift prevents Cholesky
breakdown, and iteration stops once the result is orthonormal. The product of the factors is the R
of a QR decomposition, whose SVD gives the components (Fukaya, Kannan, Nakatsukasa, Yamamoto and
Yanagisawa, "Shifted Cholesky QR for computing the QR factorization of ill-conditioned matrices",
2020).

Vectors are never shuffled. Each task emits the upper triangle of a d x d partial sum, and only the
total is collected. Task size scales with d, so the partial sums stay small relative to the input.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.llm.vectors import is_finite
from faultlens.session import ship_library, create_small_df

ROUNDOFF = 2.0**-53
# Directions with a singular value below this fraction of the data's norm are only rounding noise.
NOISE_FLOOR = 2.0**-40
# For a Gram matrix this close to the identity, unshifted Cholesky is accurate to rounding error.
CONVERGENCE_DISTANCE = 0.5
MAX_PASSES = 16
MAX_ELEMENTS_PER_BATCH = 1 << 20
# With this many vectors per dimension, a task reads 64 times as many values as it emits.
VECTORS_PER_DIMENSION = 32

TABLE_SCHEMA = (
    "component int, variance double, vector array<double>, n long, passes int"
)


@dataclass(frozen=True)
class Whitening:
    """The principal components of ``n`` vectors, one per row, by descending population variance.

    Zero-variance directions are omitted. Each component's largest-magnitude entry is positive.
    """

    n: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    passes: int

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.variances.sum()

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to ``TABLE_SCHEMA``: the mean as row 0, then one row per component.

        Vectors are only comparable if whitened by the same model, so persist it for future data.
        """
        entries = zip([None, *self.variances], [self.mean, *self.components])
        rows = (
            (index, *entry, self.n, self.passes) for index, entry in enumerate(entries)
        )
        return create_small_df(spark, rows, TABLE_SCHEMA)

    @classmethod
    def from_table(cls, table: DataFrame) -> "Whitening":
        """Load a model serialized by ``as_table``. The round trip is bit-exact."""
        rows = table.toArrow().sort_by("component")
        if rows["component"].to_pylist() != list(range(max(len(rows), 1))):
            raise ValueError("the table must hold exactly one fit")
        vectors = np.stack(rows["vector"].to_numpy())
        variances = rows["variance"].to_numpy()
        n, passes = (rows[name][0].as_py() for name in ("n", "passes"))
        return cls(n, vectors[0], vectors[1:], variances[1:], passes)


def fit_whitening(vectors: DataFrame, column: str = "embedding") -> Whitening:
    """Fit a whitening model in two Gram passes, or a few more if the data is ill-conditioned.

    Duplicate rows are included. A vector is skipped if it is null or empty, contains a null or
    non-finite value, or does not have the most common dimension (ties go to the larger). Fewer than
    two distinct vectors yield no components. Components with equal variance get an arbitrary
    orthonormal basis.
    """
    aggregator = _VectorAggregator(vectors, column)
    mean, gram = aggregator.centred_gram()
    if not gram.any():
        return Whitening(
            aggregator.n, mean, np.zeros((0, len(mean))), np.zeros(0), passes=1
        )

    # Append noise-scale ridge rows so linearly dependent columns can also be orthonormalized.
    # This shifts all squared singular values equally and leaves the singular vectors unchanged.
    identity = np.eye(len(mean))
    noise = NOISE_FLOOR * math.sqrt(np.trace(gram) + aggregator.n * mean @ mean)
    factors = [_shifted_cholesky(gram + noise**2 * identity, aggregator.n)]
    while len(factors) < MAX_PASSES:
        ridge = _solve_factors(noise * identity, factors)
        gram = (
            aggregator.gram(lambda block: _solve_factors(block - mean, factors))
            + ridge.T @ ridge
        )
        if np.linalg.norm(gram - identity, 2) < CONVERGENCE_DISTANCE:
            factors.append(np.linalg.cholesky(gram, upper=True))
            components, sum_squares = _principal_axes(
                reduce(np.matmul, reversed(factors)), noise
            )
            return Whitening(
                aggregator.n, mean, components, sum_squares / aggregator.n, len(factors)
            )
        factors.append(_shifted_cholesky(gram, aggregator.n))
    raise ArithmeticError(f"the rows were not orthonormal after {MAX_PASSES} passes")


def merge_fits(one: Whitening, other: Whitening) -> Whitening:
    """Merge two fitted models, allowing incremental updates without rescanning earlier data.

    Each model's scaled components have the same Gram matrix as its centred rows, and one extra row
    accounts for the difference in means. Stacking these gives the same R factor as the combined
    data, so no covariance matrix is formed here either. An empty model contributes nothing, and
    ``passes`` is the larger of the two counts. Raises ``ValueError`` if the dimensions differ.
    """
    if not one.n or not other.n:
        return one if one.n else other
    if len(one.mean) != len(other.mean):
        raise ValueError("the fits are of vectors with different lengths")
    n = one.n + other.n
    mean_diff = other.mean - one.mean
    mean = one.mean + mean_diff * (other.n / n)
    scaled = (
        np.sqrt(fit.n * fit.variances)[:, None] * fit.components for fit in (one, other)
    )
    stacked = np.vstack([*scaled, math.sqrt(one.n * other.n / n) * mean_diff])
    noise = NOISE_FLOOR * math.sqrt(np.square(stacked).sum() + n * mean @ mean)
    upper = np.linalg.qr(np.vstack([stacked, noise * np.eye(len(mean))]), mode="r")
    components, sum_squares = _principal_axes(upper, noise)
    return Whitening(
        n, mean, components, sum_squares / n, max(one.passes, other.passes)
    )


def whiten(
    vectors: DataFrame,
    model: Whitening,
    n_components: int | None = None,
    column: str = "embedding",
) -> DataFrame:
    """Add a ``whitened`` column: the unit-variance projection onto the top ``n_components``.

    All components are used by default. The result is null for vectors that fitting would skip. The
    input does not have to be the data the model was fitted on.
    """
    ship_library(vectors.sparkSession)
    scaled = model.components / np.sqrt(model.variances)[:, None]
    mean = model.mean
    projection = scaled[:n_components].T

    @F.arrow_udf("array<double>")
    def project(list_array: pa.Array) -> pa.Array:
        block, is_valid = _as_matrix(list_array, len(mean))
        offsets = pa.array(np.cumsum([0, *is_valid]) * projection.shape[1], pa.int32())
        values = ((block - mean) @ projection).ravel()
        return pa.ListArray.from_arrays(offsets, values, mask=pa.array(~is_valid))

    return vectors.withColumn("whitened", project(column))


def covariance_identity_error(vectors: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute difference between the covariance matrix and the identity.

    Returns 0 if there are no valid vectors.
    """
    aggregator = _VectorAggregator(vectors, column)
    mean, gram = aggregator.centred_gram()
    return float(np.abs(gram / max(aggregator.n, 1) - np.eye(len(mean))).max(initial=0))


def solve_triangular(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Solve ``X @ upper == rows`` for X by recursive block forward substitution."""
    if len(upper) == 1:
        return rows / upper
    half = len(upper) // 2
    left = solve_triangular(rows[:, :half], upper[:half, :half])
    right = solve_triangular(
        rows[:, half:] - left @ upper[:half, half:], upper[half:, half:]
    )
    return np.hstack([left, right])


class _VectorAggregator:
    """Computes sums over the ``n`` valid vectors of a column, with one pass per sum."""

    def __init__(self, vectors: DataFrame, column: str):
        ship_library(vectors.sparkSession)
        self._vectors = vectors.select(F.col(column).alias("vector"))
        valid_df = self._vectors.filter(is_finite("vector") & (F.size("vector") > 0))
        dim_counts_df = valid_df.groupBy(F.size("vector").alias("length")).count()
        self.n, self._length = dim_counts_df.agg(
            F.max(F.struct("count", "length"))
        ).first()[0] or (0, 0)
        n_full_tasks = self.n // (VECTORS_PER_DIMENSION * max(self._length, 1))
        self._tasks = max(
            n_full_tasks, vectors.sparkSession.sparkContext.defaultParallelism
        )

    def centred_gram(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean and the Gram matrix of the mean-centred rows.

        An extra column of ones sums the residuals, to correct rounding error in the initial mean.
        """
        if not self.n:
            return np.zeros(0), np.zeros((0, 0))
        mean = self._total(lambda block: block.sum(axis=0)) / self.n
        augmented_gram = self.gram(lambda block: np.insert(block - mean, 0, 1, axis=1))
        return mean + augmented_gram[0, 1:] / self.n, augmented_gram[1:, 1:]

    def gram(self, transform: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Compute the Gram matrix of the transformed rows."""

        def compute_upper_gram(block: np.ndarray) -> np.ndarray:
            rows = transform(block)
            return (rows.T @ rows)[np.triu_indices(rows.shape[1])]

        upper = self._total(compute_upper_gram)
        gram = np.zeros([math.isqrt(2 * len(upper))] * 2)
        gram[np.triu_indices_from(gram)] = gram.T[np.triu_indices_from(gram)] = upper
        return gram

    def _total(self, sum_block: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        totals = (
            self._parts(sum_block)
            .groupBy("cell")
            .agg(F.sum("part").alias("total"))
            .toArrow()
        )
        return totals.sort_by("cell")["total"].to_numpy()

    def _parts(self, sum_block: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
        """Compute each partition's partial sum (``part``) for each output element (``cell``)."""
        dim = self._length
        block_size = max(MAX_ELEMENTS_PER_BATCH // self._length, 1)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = sum(
                sum_block(
                    _as_matrix(batch["vector"][start : start + block_size], dim)[0]
                )
                for batch in batches
                for start in range(0, len(batch), block_size)
            )
            if np.ndim(total):
                yield pa.record_batch({"cell": np.arange(len(total)), "part": total})

        return self._vectors.coalesce(self._tasks).mapInArrow(
            sum_partition, "cell long, part double"
        )


def _as_matrix(list_array: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the finite vectors of length ``dim`` as a float64 matrix, plus a validity mask."""
    is_valid = (pc.list_value_length(list_array).fill_null(0).to_numpy() == dim) & (
        dim > 0
    )
    values = list_array.filter(is_valid).flatten().to_numpy(zero_copy_only=False)
    block = values.astype(np.float64).reshape(is_valid.sum(), dim)
    finite = np.isfinite(block).all(axis=1)
    is_valid[is_valid] = finite
    return block[finite], is_valid


def _solve_factors(rows: np.ndarray, factors: Sequence[np.ndarray]) -> np.ndarray:
    """Solve against each factor in turn, so each pass accounts for earlier rounding errors."""
    return reduce(solve_triangular, factors, rows)


def _shifted_cholesky(gram: np.ndarray, n: int) -> np.ndarray:
    """Cholesky-factor the Gram matrix of n rows, with a shift that exceeds its rounding error."""
    dim = len(gram)
    shift = 11 * (math.sqrt(n) + dim + 1) * dim * ROUNDOFF * np.linalg.norm(gram, 2)
    return np.linalg.cholesky(gram + shift * np.eye(dim), upper=True)


def _principal_axes(upper: np.ndarray, noise: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the right singular vectors above the noise floor and their sums of squares."""
    _, singular_values, axes = np.linalg.svd(upper)
    sum_squares = singular_values**2 - noise**2
    signs = np.sign(
        np.take_along_axis(axes, np.abs(axes).argmax(axis=1)[:, None], axis=1)
    )
    return (axes * signs)[sum_squares > noise**2], sum_squares[sum_squares > noise**2]
