from fractions import Fraction
from itertools import combinations, permutations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from faultlens.llm import jaccard_join, shared_shingles, signature_tree
from faultlens.llm.words import build_shingle_sets, tokenize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    connected_components,
    make_documents_df,
    replace_words,
    generate_prose,
    with_columns_named,
)
from tests.support import collect_sorted_rows


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def are_similar(left: set, right: set, threshold: Fraction) -> bool:
    return bool(left) and len(left & right) >= threshold * len(left | right)


def brute_force_clusters(
    rows: list[tuple], width: int = 5, threshold: str = "0.8"
) -> list[tuple]:
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    pairs = permutations(sets, 2)
    components = connected_components(
        sets, {p for p in pairs if are_similar(*map(sets.get, p), Fraction(threshold))}
    )
    return sorted((n, len(sets[n]), *reversed(components[n])) for n, _ in rows)


def build_trees(*groups: list[set[int]]) -> list[list[signature_tree.Level]]:
    sets = [tokens for group in groups for tokens in group]
    sizes = np.array([len(tokens) for tokens in sets])
    bitmaps = signature_tree.token_bitmaps(
        np.array([t for tokens in sets for t in tokens]), sizes
    )
    group_indices = np.split(
        np.arange(len(sets)), np.cumsum([len(group) for group in groups])[:-1]
    )
    return [
        signature_tree.build_tree(bitmaps[indices], sizes[indices])
        for indices in group_indices
    ]


def leaf_pairs(left_tree, right_tree, threshold: Fraction) -> list[tuple[int, int]]:
    batches = signature_tree.find_similar_leaves(left_tree, right_tree, threshold)
    return sorted(pair for batch in batches for pair in zip(*batch))


@given(
    st.lists(st.text("aAbé\0 \t\n\x0b\x1c", max_size=40), min_size=1), st.integers(1, 5)
)
def test_shingle_hashing_preserves_set_sizes_and_overlap(texts, width):
    hashes, sizes = build_shingle_sets(
        tokenize([text.encode() for text in texts]), width
    )
    hashed_sets = [
        set(chunk.tolist()) for chunk in np.split(hashes, np.cumsum(sizes)[:-1])
    ]
    raw_sets = [shingles(text, width) for text in texts]
    assert sizes.tolist() == [len(s) for s in raw_sets]
    assert [len(s & hashed_sets[0]) for s in hashed_sets] == [
        len(s & raw_sets[0]) for s in raw_sets
    ]


SETS = st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=1, max_size=70)


@given(SETS, SETS, st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(1)]))
def test_tree_traversal_matches_brute_force(left_sets, right_sets, threshold):
    left_tree, right_tree = build_trees(left_sets, right_sets)
    cross_pairs = [
        (i, j) for i in range(len(left_sets)) for j in range(len(right_sets))
    ]
    self_join_pairs = combinations(range(len(left_sets)), 2)
    assert leaf_pairs(left_tree, right_tree, threshold) == [
        (i, j)
        for i, j in cross_pairs
        if are_similar(left_sets[i], right_sets[j], threshold)
    ]
    assert leaf_pairs(left_tree, left_tree, threshold) == [
        (i, j)
        for i, j in self_join_pairs
        if are_similar(left_sets[i], left_sets[j], threshold)
    ]


def test_prunes_dissimilar_subtrees_before_reaching_leaves(monkeypatch):
    comparison_counts = []
    original_may_link = signature_tree._may_link

    def spy_may_link(left_level, left_indices, *args):
        comparison_counts.append(len(left_indices))
        return original_may_link(left_level, left_indices, *args)

    monkeypatch.setattr(signature_tree, "_may_link", spy_may_link)
    (tree,) = build_trees(
        [set(range(n // 2 * 10, n // 2 * 10 + 10)) for n in range(1_024)]
    )
    assert (
        len(leaf_pairs(tree, tree, Fraction(4, 5))) == 512
        and sum(comparison_counts) < 6 * 1_024
    )


@pytest.mark.parametrize("width, threshold", [(5, "0.8"), (2, "0.6")])
def test_splitting_large_group_into_trees_preserves_all_matches(
    spark, monkeypatch, width, threshold
):
    monkeypatch.setattr(shared_shingles, "COMMON_SAMPLE_FRACTION", 0.5)
    monkeypatch.setattr(jaccard_join, "ROOTS_PER_PIECE", 2)
    texts = [replace_words(generate_prose(1, 100), n, n % 6) for n in range(150)]
    texts += [
        f"{generate_prose(2, 40)} {generate_prose(100 + n, n % 9)}" for n in range(100)
    ]
    texts += [
        " ".join(generate_prose(3, 400).split()[8 * n : 8 * n + 100]) for n in range(30)
    ]
    rows = list(zip(np.random.default_rng(1).permutation(len(texts)).tolist(), texts))
    result_df = jaccard_join.cluster_similar_documents(
        make_documents_df(spark, rows), width, float(threshold), 15_000
    )
    assert collect_sorted_rows(result_df) == brute_force_clusters(
        rows, width, threshold
    )


def test_skips_already_connected_tree_pairs_when_not_counting_links(spark, monkeypatch):
    tree_pair_counts = []
    original_attendance = jaccard_join._attendance

    def spy_attendance(leaves_df, tree_pairs_df):
        tree_pair_counts.append(tree_pairs_df.count())
        return original_attendance(leaves_df, tree_pairs_df)

    monkeypatch.setattr(jaccard_join, "_attendance", spy_attendance)
    texts = [replace_words(generate_prose(1, 150), n, 1) for n in range(400)]
    for n in range(6):
        texts.append(replace_words(texts[-1], 1_000 + n, 3))
    texts += [
        replace_words(generate_prose(1, 150), 2_000, 9),
        generate_prose(2, 50),
        f"{generate_prose(2, 50)} more",
    ]
    rows = list(zip(np.random.default_rng(1).permutation(len(texts)).tolist(), texts))
    docs_df = make_documents_df(spark, rows)
    n_trees = 40
    result_df = jaccard_join.cluster_similar_documents(
        docs_df, shingles_per_tree=6_700, count_links=False
    )
    assert collect_sorted_rows(result_df) == [
        row[:3] for row in brute_force_clusters(rows)
    ]
    assert sum(tree_pair_counts) < 5 * n_trees


@pytest.fixture
def shipped_sets(spark, monkeypatch):
    """Return a function that clusters texts and counts the shuffled shingle sets and resulting components."""
    counts = []
    original_attendance = jaccard_join._attendance

    def spy_attendance(leaves_df, tree_pairs_df):
        replicated_df = original_attendance(leaves_df, tree_pairs_df)
        counts.append(replicated_df.count())
        return replicated_df

    def run_join(texts: list[str]) -> tuple[int, int]:
        docs_df = make_documents_df(spark, enumerate(texts))
        result_df = jaccard_join.cluster_similar_documents(
            docs_df, shingles_per_tree=30_000, count_links=False
        )
        return sum(counts), result_df.select("component_id").distinct().count()

    monkeypatch.setattr(jaccard_join, "_attendance", spy_attendance)
    return run_join


def test_templated_pages_below_threshold_shuffle_no_sets(shipped_sets):
    pages = [
        f"{generate_prose(0, 174)} own{n} {generate_prose(n + 1, 29)}"
        for n in range(2_000)
    ]
    assert shipped_sets(pages) == (0, 2_000)


def test_set_replication_is_bounded_for_large_near_duplicate_cluster(shipped_sets):
    n_sets, n_components = shipped_sets(
        [replace_words(generate_prose(0, 200), n, 1) for n in range(2_000)]
    )
    assert n_sets < 4 * 2_000 and n_components == 1


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = generate_prose(1, 100_000)
    words = generate_prose(2, 104).split()
    boundary_texts = [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                long_text,
                replace_words(long_text, 1, 500),
                *boundary_texts,
            ]
        )
    )
    rows += rows[-3:]
    docs_df = with_columns_named(
        make_documents_df(spark, [*rows, (None, "one")]), "id", "digest", "n_links"
    )
    actual = collect_sorted_rows(jaccard_join.cluster_similar_documents(docs_df))
    assert actual == [(None, 1, None, 0), *brute_force_clusters(rows)]
    assert [row[-1] for row in actual[-6::2]] == [1, 1, 0]


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_prose(1, 200)
    expected = [
        (None, text),
        (1, text),
        (4, generate_prose(2, 50)),
        (5, None),
        (6, None),
    ]
    rows = [
        *expected,
        (2, replace_words(text, 1, 1)),
        (3, text.upper()),
        (3, text.upper()),
        expected[2],
    ]
    docs_df = with_columns_named(
        make_documents_df(spark, rows), "count", "_unwanted", "a.b"
    )
    actual = collect_sorted_rows(jaccard_join.drop_near_duplicates(docs_df))
    assert actual == [(*row, "count", "_unwanted", "a.b") for row in expected]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join.cluster_similar_documents(
        make_documents_df(spark, [])
    ).isEmpty()
