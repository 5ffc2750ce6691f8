from functools import reduce

import numpy as np
import pytest

from faultlens.llm import queries, whitening
from faultlens.session import create_small_df
from tests.llm.corpus import with_columns_named
from tests.support import final_plan, collect_sorted_rows


def make_embeddings_df(spark, vectors):
    rows = enumerate(vectors.tolist() if isinstance(vectors, np.ndarray) else vectors)
    return create_small_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)


def make_matrix_with_spectrum(
    n: int, singular_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a centred n-row matrix with the given singular values, and its principal axes."""
    rng = np.random.default_rng(1)
    dim = len(singular_values)
    scores = np.linalg.qr(np.c_[np.ones(n), rng.normal(size=(n, dim))]).Q[:, 1:]
    axes = np.linalg.qr(rng.normal(size=(dim, dim))).Q
    return scores * singular_values @ axes, axes


def whitened_rows(df, fit, n_components=None) -> list:
    rows = collect_sorted_rows(
        whitening.whiten(df, fit, n_components).select("vec_id", "whitened")
    )
    return [values for _, values in rows]


@pytest.mark.parametrize("size", [1, 2, 7, 64])
def test_solve_triangular_inverts_matrix_product(size):
    rng = np.random.default_rng(size)
    rows = rng.normal(size=(5, size))
    upper = np.linalg.qr(rng.normal(size=(99, size))).R
    assert whitening.solve_triangular(rows @ upper, upper) == pytest.approx(rows)


def test_whitening_matches_covariance_eigendecomposition(spark, sample_dir):
    df = queries.read_table(spark, sample_dir, "embeddings")
    vectors = np.array(
        [vector for _, vector in collect_sorted_rows(df.select("vec_id", "embedding"))]
    )
    eigenvalues, axes = (
        part[..., ::-1] for part in np.linalg.eigh(np.cov(vectors.T, bias=True))
    )
    expected = ((vectors - vectors.mean(axis=0)) @ axes / np.sqrt(eigenvalues))[:, :8]
    fit = whitening.fit_whitening(df)
    actual = np.array(whitened_rows(df, fit, 8))
    assert (fit.n, fit.passes) == (len(vectors), 2)
    assert fit.explained == pytest.approx(eigenvalues / eigenvalues.sum(), rel=1e-10)
    assert actual == pytest.approx(
        expected * np.sign(actual[0] * expected[0]), abs=1e-9
    )
    assert "Exchange" not in final_plan(whitening.whiten(df, fit))


def test_fit_recovers_variances_below_covariance_matrix_precision(spark):
    spectrum = np.logspace(0, -10, 6)
    vectors, axes = make_matrix_with_spectrum(400, spectrum)
    assert np.linalg.eigvalsh(vectors.T @ vectors)[0] != pytest.approx(
        1e-20, rel=1, abs=0
    )
    df = make_embeddings_df(spark, vectors)
    fit = whitening.fit_whitening(df)
    assert fit.passes > 2 and fit.variances == pytest.approx(
        spectrum**2 / 400, rel=1e-5, abs=0
    )
    assert np.abs(fit.components @ axes.T) == pytest.approx(np.eye(6), abs=1e-6)
    assert whitening.covariance_identity_error(whitening.whiten(df, fit)) < 1e-4


def test_large_offset_does_not_reduce_accuracy(spark):
    vectors = np.random.default_rng(1).integers(-50, 50, (300, 5)) * np.arange(1.0, 6)
    baseline, shifted = (
        whitening.fit_whitening(make_embeddings_df(spark, vectors + offset))
        for offset in (0, 1e9)
    )
    assert shifted.variances == pytest.approx(baseline.variances, rel=1e-12)
    assert shifted.components == pytest.approx(baseline.components, abs=1e-10)


def test_constant_and_collinear_columns_add_no_components(spark):
    independent = np.random.default_rng(1).normal(size=(200, 3))
    df = make_embeddings_df(
        spark,
        np.c_[
            independent, np.full(200, 0.1), independent[:, 0] - 3 * independent[:, 1]
        ],
    )
    fit = whitening.fit_whitening(df)
    assert (
        len(fit.components) == 3
        and whitening.covariance_identity_error(whitening.whiten(df, fit)) < 1e-12
    )


def test_whitening_ignores_invalid_vectors_and_handles_tied_variances(spark):
    valid = [[1.0, 1.0], [1.0, -1.0], [-1.0, 1.0], [-1.0, -1.0]] * 2
    invalid = [
        None,
        [],
        [1.0, None],
        [np.nan, 0.0],
        [np.inf, 0.0],
        [5.0],
        [1.0, 2.0, 3.0],
    ]
    df = with_columns_named(
        make_embeddings_df(spark, valid + invalid), "whitened", "vector", "count", "a.b"
    )
    fit = whitening.fit_whitening(df)
    actual = whitened_rows(df, fit)
    assert fit.n == 8 and fit.explained == pytest.approx([0.5, 0.5])
    assert np.cov(np.array(actual[:8]).T, bias=True) == pytest.approx(np.eye(2))
    assert actual[8:] == [None] * len(invalid) and actual[:4] == actual[4:8]
    assert whitening.whiten(df, fit).columns == df.columns


@pytest.mark.parametrize("vectors", [[], [None], [[0.1, 0.7]], [[0.1, 0.7]] * 30])
def test_fewer_than_two_distinct_vectors_yield_no_components(spark, vectors):
    df = make_embeddings_df(spark, vectors)
    fit = whitening.fit_whitening(df)
    assert len(fit.explained) == 0 and whitened_rows(df, fit) == [
        v and [] for v in vectors
    ]


def test_covariance_identity_error_is_computed_from_rows(spark):
    df = make_embeddings_df(spark, [[7.0, 1.0], [3.0, 1.0], [7.0, -1.0], [3.0, -1.0]])
    assert whitening.covariance_identity_error(df, "embedding") == pytest.approx(3)


def test_small_partitions_of_high_dimensional_vectors_are_coalesced(spark):
    vectors = np.random.default_rng(1).normal(size=(600, 40))
    cores = spark.sparkContext.defaultParallelism
    aggregator = whitening._VectorAggregator(
        make_embeddings_df(spark, vectors).repartition(10 * cores), "embedding"
    )
    assert aggregator._parts(lambda block: block.sum(axis=0)).count() <= 40 * cores
    assert aggregator.gram(lambda block: block) == pytest.approx(vectors.T @ vectors)


@pytest.mark.parametrize("n", [0, 1, 50])
def test_saved_fit_whitens_new_vectors_identically(spark, tmp_path, n):
    vectors = np.random.default_rng(1).normal(size=(60, 4))
    fit = whitening.fit_whitening(make_embeddings_df(spark, vectors[:n]))
    new_df = make_embeddings_df(spark, vectors)
    fit.as_table(spark).write.parquet(str(tmp_path / "fit"))
    saved_df = spark.read.parquet(str(tmp_path / "fit"))
    loaded = whitening.Whitening.from_table(saved_df)
    assert (loaded.n, loaded.passes, list(loaded.variances)) == (
        n,
        fit.passes,
        list(fit.variances),
    )
    assert whitened_rows(new_df, loaded) == whitened_rows(new_df, fit)
    for invalid_df in (saved_df.union(saved_df), saved_df.filter("component > 0")):
        with pytest.raises(ValueError, match="one fit"):
            whitening.Whitening.from_table(invalid_df)


def merged_fit(spark, batches) -> whitening.Whitening:
    fits = (
        whitening.fit_whitening(make_embeddings_df(spark, batch)) for batch in batches
    )
    return reduce(whitening.merge_fits, fits)


def test_merged_fits_match_full_fit_on_ill_conditioned_data(spark):
    singular_values = np.logspace(0, -8, 6)
    rows, axes = make_matrix_with_spectrum(300, singular_values)
    fit = merged_fit(spark, np.split(rows[np.argsort(rows[:, 0])], [1, 40]))
    assert fit.n == 300 and fit.mean == pytest.approx(0, abs=1e-15)
    assert fit.variances == pytest.approx(singular_values**2 / 300, rel=1e-6, abs=0)
    assert np.abs(fit.components @ axes.T) == pytest.approx(np.eye(6), abs=1e-6)
    assert (
        whitening.covariance_identity_error(
            whitening.whiten(make_embeddings_df(spark, rows), fit)
        )
        < 1e-6
    )


def test_merge_accepts_empty_and_zero_variance_fits_but_rejects_dimension_mismatch(
    spark,
):
    fit = merged_fit(spark, [[], [[1.0, 5.0], [1.0, 5.0]], [None], [[4.0, 5.0]]])
    assert (fit.n, fit.mean.tolist()) == (3, [2, 5])
    assert fit.components == pytest.approx(np.array([[1, 0]]))
    assert fit.variances == pytest.approx([2])
    assert whitening.merge_fits(fit, fit).variances == pytest.approx([2])
    with pytest.raises(ValueError, match="different lengths"):
        whitening.merge_fits(fit, merged_fit(spark, [[[1.0]]]))
