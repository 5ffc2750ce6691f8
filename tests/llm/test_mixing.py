from collections import Counter

import pytest

from faultlens.llm import mixing, queries
from faultlens.session import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, with_columns_named
from tests.support import collect_rows, collect_sorted_rows


def make_corpus_df(spark, rows):
    return make_documents_df(spark, rows, "source string")


def water_fill(weights: list[float], caps: list[float], budget: float) -> list[float]:
    """Compute the expected per-source targets by bisecting on the water-filling level."""
    low, high = 0.0, 1e12
    for _ in range(200):
        level = (low + high) / 2
        targets = [min(weight * level, cap) for weight, cap in zip(weights, caps)]
        low, high = (level, high) if sum(targets) < budget else (low, level)
    return targets


def assert_follows_cycle(plan_df):
    rows_by_source: dict[str | None, list] = {}
    for row in sorted(
        plan_df.collect(), key=lambda row: (row.source is None, row.source or "")
    ):
        rows_by_source.setdefault(row.source, []).append(row)
    sizes = [sum(row.size for row in rows) for rows in rows_by_source.values()]
    weights = [index % 3 + 1 for index in range(len(sizes))]
    targets = water_fill(weights, [3 * size for size in sizes], sum(sizes))
    for rows, size, target in zip(rows_by_source.values(), sizes, targets):
        assert all(
            (r.source_size, r.target) == (size, pytest.approx(target)) for r in rows
        )
        assert (
            abs(sum(r.size * r.copies for r in rows) - target)
            <= max(r.size for r in rows) / 2
        )
        copy_counts = {row.copies for row in rows}
        assert max(copy_counts) <= 3 and max(copy_counts) - min(copy_counts) <= 1


@pytest.mark.parametrize(
    "budget, expected",
    [
        (6, [1, 2, 3, 0]),
        (100, [55, 35, 10, 0]),
        (5_000, [1_000, 35, 10, 0]),
        (0, [0, 0, 0, 0]),
    ],
)
def test_redistributes_excess_budget_until_no_source_exceeds_cap(
    spark, budget, expected
):
    sources_df = create_small_df(
        spark, [(1, 1_000), (2, 35), (3, 10), (None, 9)], "weight int, cap long"
    )
    targets_df = mixing.allocate_capped_budget(sources_df, budget).select("target")
    assert [target for (target,) in collect_rows(targets_df)] == pytest.approx(expected)


def test_each_source_is_within_half_a_document_of_target(spark, sample_dir):
    plan_df = queries.source_mix(spark, sample_dir)
    assert_follows_cycle(plan_df)
    assert plan_df.filter("taken <> size * copies").isEmpty()


def test_edge_case_mix_matches_plan_regardless_of_partitioning(
    spark, without_broadcast
):
    sources = ["big"] * 12 + ["Z", "a", "é", "", None]
    rows = [(n, "word " * (n % 40), sources[n % len(sources)]) for n in range(400)]
    rows += [(None, text, "big") for text in EDGE_CASE_TEXTS] + rows[:30]
    rows += [(500, None, "wordless"), (501, "long " * 100_000, "big")]
    extra_columns = ("size", "_key", "_salt", "rule", "a.b")
    weight_fn = mixing.cyclic_weights([1, 2, 3])
    docs_df = with_columns_named(make_corpus_df(spark, rows), *extra_columns)
    plan_df = mixing.plan_mix(docs_df, weight_fn)
    mixed_df = mixing.mix(docs_df.repartition(5), weight_fn)
    assert_follows_cycle(plan_df)
    planned_counts = Counter(
        row.doc_id for row in plan_df.collect() for _ in range(row.copies)
    )
    assert Counter(row[0] for row in collect_rows(mixed_df)) == planned_counts
    assert set(collect_rows(mixed_df)) <= {(*row, *extra_columns) for row in rows}


def test_named_weights_and_seed_determine_sample(spark):
    docs_df = make_corpus_df(
        spark, [(n, "one two", ["web", None, "spam"][n % 3]) for n in range(300)]
    )
    weight_fn = mixing.named_weights({"web": 3, None: 1})
    first_df, second_df = (
        mixing.mix(docs_df, weight_fn, budget=2 / 3, seed=seed) for seed in (1, 2)
    )
    assert dict(first_df.groupBy("source").count().collect()) == {"web": 150, None: 50}
    assert collect_sorted_rows(first_df) != collect_sorted_rows(second_df)


def test_empty_input_returns_no_rows(spark):
    assert mixing.plan_mix(
        make_corpus_df(spark, []), mixing.cyclic_weights([1])
    ).isEmpty()
