import numpy as np
import pytest

from faultlens.llm import block_search
from faultlens.session import create_small_df
from tests.llm.corpus import with_columns_named
from tests.support import collect_rows, collect_sorted_rows


def make_vectors_df(spark, rows):
    return create_small_df(spark, rows, "vec_id long, weights array<long>").repartition(
        3
    )


def brute_force_top_k(vectors: dict, k: int) -> list[tuple]:
    def score(left: list[int], right: list[int]) -> int:
        return max(min(sum(a * b for a, b in zip(left, right)), 2**63 - 1), -(2**63))

    rows = []
    for query_id, query in sorted(vectors.items()):
        ranked = sorted(
            (-score(query, v), n) for n, v in vectors.items() if n != query_id
        )
        rows += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(ranked[:k], start=1)
        ]
    return rows


def search_all(vectors_df, k: int):
    index = block_search.build_index(vectors_df, block_size=4, shard_size=50)
    return collect_sorted_rows(
        block_search.search(index, vectors_df, k, True, queries_per_task=70)
    )


@pytest.mark.parametrize("largest", [2, 10**5, 2**40])
def test_search_is_exact_across_shards_ties_and_magnitudes(spark, largest):
    weights = np.random.default_rng(1).integers(-largest, largest, (150, 5)).tolist()
    vectors = dict(zip(range(-150, 300, 3), weights))
    assert search_all(make_vectors_df(spark, vectors.items()), 5) == brute_force_top_k(
        vectors, 5
    )


def test_search_skips_invalid_rows_and_deduplicates_ids(spark):
    valid_vectors = {1: [1, 2], 2: [3], 3: [], 4: [-1, -1, 7], 5: [0, 0]}
    bad_rows = [(None, [9, 9]), (6, None), (7, [9, None]), (1, [1, 2]), (2, [4])]
    vectors_df = with_columns_named(
        make_vectors_df(spark, [*valid_vectors.items(), *bad_rows]), "shard", "score"
    )
    assert search_all(vectors_df, 10) == brute_force_top_k(valid_vectors, 10)


@pytest.mark.parametrize("rows", [[], [(1, [1])], [(1, []), (2, [])]])
def test_search_handles_empty_and_minimal_inputs(spark, rows):
    assert search_all(make_vectors_df(spark, rows), 3) == brute_force_top_k(
        dict(rows), 3
    )


@pytest.mark.parametrize("terms, parts", [(4, 1), (64, 10)])
def test_shard_and_batch_counts_scale_with_vector_dimension(
    spark, monkeypatch, terms, parts
):
    for limit_name in ("SMALLEST_SHARD", "LARGEST_SHARD", "LARGEST_BATCH"):
        monkeypatch.setattr(block_search, limit_name, 1_280)
    replication_factors = {}
    original_once_per = block_search._once_per

    def spy_once_per(df, name, count):
        replication_factors[name] = count
        return original_once_per(df, name, count)

    monkeypatch.setattr(block_search, "_once_per", spy_once_per)
    weights = dict(
        enumerate(np.random.default_rng(1).integers(-9, 9, (200, terms)).tolist())
    )
    vectors_df = make_vectors_df(spark, weights.items())
    result_df = block_search.search(
        block_search.build_index(vectors_df, block_size=2), vectors_df, 3, True
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(weights, 3)
    assert replication_factors == {"shard": parts, "batch": parts}


def test_quantization_floors_components_and_requires_finite_values(spark):
    embeddings = [
        [0.5, -0.001],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
        [3e38],
    ]
    df = create_small_df(spark, zip(embeddings), "embedding array<float>")
    weights = [
        row[0] for row in collect_rows(df.select(block_search.quantized("embedding")))
    ]
    assert weights == [[128, -1], None, None, None, None, [2**63 - 1]]


def test_prunes_blocks_below_kth_score():
    rng = np.random.default_rng(2)
    forward = (
        rng.integers(-99, 99, (200, 1, 16)) + rng.integers(-3, 3, (200, 8, 16))
    ) * 1.0
    ids = np.arange(1_600).reshape(200, 8)
    blocks = block_search.Blocks(
        ids, ids >= 0, forward.max(axis=1), forward.min(axis=1), forward
    )
    queries = forward[:20, 0]
    scores, _, n_scored = block_search.search_top_k(blocks, queries, k=5)
    assert (scores == -np.sort(-queries @ forward.reshape(-1, 16).T)[:, :5]).all()
    assert n_scored < 3 * len(queries)
