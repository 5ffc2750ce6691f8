from fractions import Fraction
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from faultlens.llm import minhash, minhash_join, queries, queries_sql
from faultlens.llm.minhash import MinHasher
from faultlens.llm.words import ShingleSets
from faultlens.operators.joins import sparse_lookup
from faultlens.session import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    connected_components,
    make_documents_df,
    replace_words,
    generate_prose,
    with_columns_named,
)
from tests.llm.test_jaccard_join import are_similar, shingles
from tests.support import (
    assert_matches_sql,
    final_plan,
    collect_rows,
    get_shuffle_metrics,
    collect_sorted_rows,
)

HASHER = MinHasher()


def signatures(texts: list[str | None]) -> np.ndarray:
    return HASHER.signatures(HASHER.sets(pa.array(texts, pa.string())))


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    """Return the connected components of similar pairs that collide in at least one LSH band."""
    shingle_sets = {doc_id: shingles(text, 5) for doc_id, text in rows}
    signature_by_id = dict(
        zip((doc_id for doc_id, _ in rows), signatures([text for _, text in rows]))
    )

    def has_band_collision(left_id: int, right_id: int) -> bool:
        return (
            (signature_by_id[left_id] == signature_by_id[right_id])[:126]
            .reshape(21, 6)
            .all(axis=1)
            .any()
        )

    similar_pairs = (
        p
        for p in permutations(shingle_sets, 2)
        if are_similar(*map(shingle_sets.get, p), Fraction(4, 5))
    )
    components = connected_components(
        shingle_sets, {pair for pair in similar_pairs if has_band_collision(*pair)}
    )
    return sorted((doc_id, components[doc_id][1]) for doc_id, _ in rows)


def with_shuffled_ids(texts: list[str]) -> list[tuple]:
    return list(zip(np.random.default_rng(1).permutation(len(texts)).tolist(), texts))


def test_signature_is_minimum_over_all_shingles():
    texts = [generate_prose(1, 3), None, generate_prose(2, 5_000), ""]
    hashes, sizes = HASHER.sets(pa.array(texts))
    shingle_signatures = HASHER.signatures(
        ShingleSets(hashes, np.ones(len(hashes), np.int64))
    )
    groups = np.split(shingle_signatures, np.cumsum(sizes)[:-1])
    assert (
        signatures(texts) == [group.min(axis=0, initial=2**32 - 1) for group in groups]
    ).all()
    assert len(set(shingle_signatures.argmin(axis=0))) > 120


def test_jaccard_estimate_is_unbiased(spark):
    rows = [
        (n, generate_prose(n, 200), replace_words(generate_prose(n, 200), n, n % 40))
        for n in range(400)
    ]
    docs_df = make_documents_df(spark, rows, "edited string").withColumn(
        "both", F.array("text", "edited")
    )
    similarity_col = minhash.estimate_jaccard(
        F.col("fingerprint")[0], F.col("fingerprint")[1]
    )
    fingerprints_df = minhash.with_fingerprints(docs_df, column="both")
    estimated = np.array(
        collect_sorted_rows(fingerprints_df.select("doc_id", similarity_col))
    )[:, 1]
    shingle_sets = [(shingles(left, 5), shingles(right, 5)) for _, left, right in rows]
    exact = np.array(
        [len(left & right) / len(left | right) for left, right in shingle_sets]
    )
    binomial_variance = (exact * (1 - exact) / HASHER.permutations).mean()
    assert (
        abs((estimated - exact).mean()) < 0.006 and (estimated[exact == 1] == 1).all()
    )
    assert (estimated - exact).var() == pytest.approx(binomial_variance, rel=0.25)


def test_edge_case_fingerprints_depend_only_on_full_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 400_000),
        f"{generate_prose(1, 400_000)} {generate_prose(2, 40_000)}",
    ] * 2
    docs_df = make_documents_df(
        spark, [(n % 3 or None, text) for n, text in enumerate(texts)]
    )
    docs_df = with_columns_named(docs_df, "fingerprint", "_fingerprints", "a.b")
    fingerprints_df = minhash.with_fingerprints(docs_df)
    actual = set(collect_rows(fingerprints_df.select("text", "fingerprint")))
    assert actual == {(text, signatures([text]).tobytes()) for text in texts}
    assert (
        fingerprints_df.columns == docs_df.columns
        and fingerprints_df.count() == len(texts)
    )
    fingerprints = dict(actual)
    assert (
        fingerprints[None]
        == fingerprints[""]
        == fingerprints["\n"]
        != fingerprints["one"]
        == fingerprints["ONE"]
    )
    assert fingerprints[texts[-1]] != fingerprints[texts[-2]]


def test_fingerprinting_does_not_shuffle(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    assert "Exchange" not in final_plan(minhash.with_fingerprints(docs_df))


def test_recall_at_threshold_matches_collision_probability():
    texts = [generate_prose(n, 104) for n in range(2_000)]
    truncated_texts = [" ".join(text.split()[:84]) for text in texts]
    full_keys, truncated_keys = (
        minhash_join.band_keys(signatures(batch), 6)
        for batch in (texts, truncated_texts)
    )
    recall = (full_keys == truncated_keys).any(axis=1).mean()
    assert recall == pytest.approx(
        minhash_join.collision_probability(0.8, 128), abs=0.003
    )
    assert recall > 0.99 and not (full_keys == np.roll(truncated_keys, 1, axis=0)).any()


def test_sample_components_match_exact_join(spark, sample_dir):
    clusters_df = minhash_join.near_duplicates(
        queries.read_table(spark, sample_dir, "documents")
    )
    expected_sql = f"SELECT doc_id, component_id FROM ({queries_sql.SIMILAR_DOCUMENTS})"
    assert_matches_sql(clusters_df, expected_sql, sample_dir)


def test_splitting_skewed_buckets_preserves_components(
    spark, without_broadcast, monkeypatch
):
    monkeypatch.setattr(minhash_join, "MAX_STRAY_LOTS", 100)
    texts = [replace_words(generate_prose(1, 150), n, n % 6) for n in range(120)]
    for n in range(60):
        page = f"{generate_prose(2, 174)} {generate_prose(100 + n, 30)}"
        texts += [page, f"{page} {generate_prose(200 + n, 30)}"]
    rows = with_shuffled_ids(texts)
    clusters_df = minhash_join.near_duplicates(
        make_documents_df(spark, rows), bytes_per_piece=20_000
    )
    assert collect_sorted_rows(clusters_df) == brute_force_clusters(rows)


def test_text_lookups_stay_linear_for_near_duplicates_and_templated_pages(
    spark, monkeypatch
):
    lookup_row_counts = []

    def spy_sparse_lookup(texts_df, candidates_df, *args, **kwargs):
        lookup_row_counts.append(candidates_df.count())
        return sparse_lookup(texts_df, candidates_df, *args, **kwargs)

    monkeypatch.setattr(minhash_join, "sparse_lookup", spy_sparse_lookup)
    text = generate_prose(1, 200)
    template = generate_prose(2, 174)
    texts = [replace_words(text, n, 1) for n in range(1_000)]
    texts += [f"{template} own{n} {generate_prose(n + 3, 29)}" for n in range(1_000)]
    texts += [f"{page} and one more line" for page in texts[-20:]]
    clusters_df = minhash_join.near_duplicates(
        make_documents_df(spark, enumerate(texts)), bytes_per_piece=60_000
    )
    components = [component for _, component in collect_sorted_rows(clusters_df)]
    assert components == [*[0] * 1_000, *range(1_000, 2_000), *range(1_980, 2_000)]
    assert len(lookup_row_counts) == 3 and sum(lookup_row_counts) < 12 * len(texts)


def test_shuffles_only_candidates_when_ids_exceed_broadcast_limit(
    spark, without_broadcast, monkeypatch
):
    lookup_dfs = []

    def spy_sparse_lookup(*args, **kwargs):
        lookup_dfs.append(sparse_lookup(*args, **kwargs))
        return lookup_dfs[-1]

    monkeypatch.setattr(minhash_join, "sparse_lookup", spy_sparse_lookup)
    monkeypatch.setattr(minhash_join, "ID_BROADCAST_BYTES", -1)
    texts = [generate_prose(n, 200) for n in range(2_000)]
    texts += [replace_words(text, 1, 1) for text in texts[:50]]
    clusters_df = minhash_join.near_duplicates(
        materialize(make_documents_df(spark, enumerate(texts)))
    )
    assert collect_sorted_rows(clusters_df) == [(n, n % 2_000) for n in range(2_050)]
    assert (
        100
        <= sum(
            s.rows
            for df in lookup_dfs
            for s in get_shuffle_metrics(df)
            if "text" in s.columns
        )
        < 150
    )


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
        make_documents_df(spark, [*rows, (None, "one")]), "id", "digest", "root"
    )
    actual = collect_sorted_rows(minhash_join.near_duplicates(docs_df))
    assert actual == [(None, None), *brute_force_clusters(rows)]
    assert [doc_id - component for doc_id, component in actual[-6::2]] == [0, 1, 0]


def test_empty_input_returns_no_rows(spark):
    assert minhash_join.near_duplicates(make_documents_df(spark, [])).isEmpty()
    assert minhash.with_fingerprints(make_documents_df(spark, [])).isEmpty()


def test_chooses_widest_band_that_meets_recall_target():
    widths = {
        t: minhash_join.choose_band_width(t, 128) for t in (0.3, 0.5, 0.8, 0.9, 1.0)
    }
    assert widths == {0.3: 2, 0.5: 3, 0.8: 6, 0.9: 10, 1.0: 128}
    with pytest.raises(ValueError, match="recall"):
        minhash_join.choose_band_width(0.2, 128)


def test_lower_threshold_preserves_recall(spark):
    pairs = [
        (generate_prose(n, 200), replace_words(generate_prose(n, 200), n, 12))
        for n in range(200)
    ]
    assert all(
        are_similar(shingles(a, 5), shingles(b, 5), Fraction(1, 2)) for a, b in pairs
    )
    rows = list(enumerate(text for pair in pairs for text in pair))
    component_by_id = dict(
        collect_rows(
            minhash_join.near_duplicates(make_documents_df(spark, rows), threshold=0.5)
        )
    )
    assert all(
        doc_id // 2 == component // 2 for doc_id, component in component_by_id.items()
    )
    assert (
        sum(doc_id != component for doc_id, component in component_by_id.items()) >= 198
    )
    wide_band_keys = minhash_join.band_keys(signatures([text for _, text in rows]), 6)
    assert (wide_band_keys[::2] == wide_band_keys[1::2]).any(axis=1).sum() < 150
