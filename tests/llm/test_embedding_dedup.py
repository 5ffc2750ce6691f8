import numpy as np
import pytest

from faultlens.llm import embedding_dedup
from faultlens.llm.embedding_dedup import Quantized, near_duplicates
from faultlens.session import create_small_df
from tests.llm.corpus import connected_components, with_columns_named
from tests.support import collect_sorted_rows


def make_vectors_df(spark, rows):
    schema = "vec_id long, embedding array<double>, label int"
    return create_small_df(spark, rows, schema).repartition(3)


@pytest.mark.parametrize("length", [1, 3, 64, 2_000])
def test_cosine_ceiling_is_a_tight_upper_bound(length):
    vectors = np.random.default_rng(length).standard_t(3, (300, length))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    quantized = Quantized.of(vectors)
    slack = quantized.cosine_ceiling(quantized) - unit_vectors @ unit_vectors.T
    assert (
        quantized.codes.dtype == np.int8 and slack.min() >= 0 and np.median(slack) < 0.1
    )


def test_matches_near_threshold_are_exact_across_blocks(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3, 16))[np.arange(300) % 3] + rng.normal(
        0, 0.17, (300, 16)
    )
    vectors[200:] = vectors[7]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similar_pairs = np.argwhere(unit_vectors @ unit_vectors.T >= 0.98).tolist()
    expected = connected_components(
        range(300), {(a, b) for a, b in similar_pairs if a != b and a % 2 == b % 2}
    )
    rows = [(n, vector, n % 2) for n, vector in enumerate(vectors.tolist())]
    result_df = near_duplicates(make_vectors_df(spark, rows), components_per_block=300)
    assert collect_sorted_rows(result_df) == [
        (n, *stats, n == stats[1]) for n, stats in expected.items()
    ]


def test_block_size_scales_with_rows_per_label_up_to_limit(spark, monkeypatch):
    def count_blocks(n_rows: int) -> int:
        vectors_df = spark.range(n_rows).selectExpr(
            "id", "1 AS label", "array(1.0, id) AS embedding"
        )
        return (
            embedding_dedup._replicate_to_block_pairs(vectors_df, None).count()
            // n_rows
        )

    monkeypatch.setattr(embedding_dedup, "SMALLEST_BLOCK", 10)
    assert count_blocks(5_000) == count_blocks(50_000) > 1
    monkeypatch.setattr(embedding_dedup, "LARGEST_BLOCK", 100)
    assert count_blocks(5_000) == 100


def test_matches_are_exact_across_tiles_within_a_block(spark):
    rng = np.random.default_rng(2)
    n_rows = 2 * embedding_dedup.TILE_ROWS + 76
    centroids = rng.normal(size=(200, 16))[np.arange(n_rows) % 200]
    vectors = centroids + rng.normal(0, 0.14, (n_rows, 16))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similar_pairs = np.argwhere(unit_vectors @ unit_vectors.T >= 0.98).tolist()
    expected = connected_components(
        range(n_rows), {(a, b) for a, b in similar_pairs if a != b}
    )
    result_df = near_duplicates(
        make_vectors_df(spark, [(*row, 1) for row in enumerate(vectors.tolist())])
    )
    assert collect_sorted_rows(result_df) == [
        (n, *stats, n == stats[1]) for n, stats in expected.items()
    ]


def test_invalid_vectors_are_unmatched_and_duplicate_rows_count_once(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
    ] * 2
    unmatched = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    unmatched += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0, 0.0], 1),
    ]
    matched = [
        (30, [1e300, 1e300], 1),
        (31, [1e-300, 1e-300], 1),
        *[(32, [1.0, 1.0], 1)] * 2,
    ]
    vectors_df = make_vectors_df(spark, [(None, [1.0, 1.0], 1), *unmatched, *matched])
    result_df = near_duplicates(
        with_columns_named(vectors_df, "id", "digest", "kept", "piece")
    )
    assert collect_sorted_rows(result_df) == [
        (None, 0, None, True),
        *((n, 0, n, True) for n, _, _ in unmatched),
        *((n, 2, 30, n == 30) for n, _, _ in matched),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(make_vectors_df(spark, [])).isEmpty()
