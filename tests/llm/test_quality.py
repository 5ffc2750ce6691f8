import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from faultlens.llm import quality, queries
from faultlens.llm.quality_features import N_FEATURES, text_features
from faultlens.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    with_columns_named,
)
from tests.support import collect_rows, collect_sorted_rows


def generate_spam(seed: int, share: float = 1.0) -> str:
    """Generate synthetic spam: prose whose last ``share`` of words are uppercased and end in ``!!$$``."""
    words = generate_prose(seed, 100).split()
    start = round(len(words) * (1 - share))
    return " ".join(words[:start] + [f"{word.upper()}!!$$" for word in words[start:]])


CORPUS = [
    (n, generate_spam(n) if n % 4 == 0 else generate_prose(n, 60 + n))
    for n in range(120)
]


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def labels(spark):
    return make_labels_df(spark, [(n, int(n % 4 != 0)) for n in range(60)])


def test_held_out_predictions_match_labels(spark, large_sample_dir):
    scored_df = queries.quality_scores(spark, large_sample_dir)
    labelled_df = scored_df.join(
        queries.read_table(spark, large_sample_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        labelled_df.filter("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.99 and positive_rate_by_label[0] < 0.05
    assert (
        scored_df.count()
        == queries.read_table(spark, large_sample_dir, "documents").count()
    )
    assert scored_df.filter(
        "predicted <> int(score >= 0.3) OR score NOT BETWEEN 0 AND 1"
    ).isEmpty()


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = queries.read_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = queries.read_table(spark, sample_dir, "documents").select(
        "doc_id", "text"
    )
    docs_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    altered_df, original_df = (
        queries.quality_scores(spark, str(d)) for d in (tmp_path, sample_dir)
    )
    assert collect_sorted_rows(altered_df) == collect_sorted_rows(original_df)


def test_ranker_learns_order_from_pairwise_preferences(spark):
    docs_df = make_documents_df(
        spark, [(n, generate_spam(n, share=n % 5 / 4)) for n in range(100)]
    )
    pairs = [(n, n + 1) for n in range(80) if n % 5 < 4] + [(None, 1), (7, 5_000)]
    ranker = quality.fit_ranker(
        docs_df, create_small_df(spark, pairs, "winner long, loser long")
    )
    held_out_df = docs_df.filter("doc_id >= 85").select(
        "doc_id", ranker.strength(spark, "text")
    )
    strengths = np.array(collect_sorted_rows(held_out_df))[:, 1].reshape(-1, 5)
    assert (np.diff(strengths) < 0).all()


def test_weights_match_logistic_regression_on_feature_differences(spark, labels):
    pairs_df = quality.sample_preference_pairs(labels)
    features = text_features(pa.array([text for _, text in CORPUS]))
    feature_diffs = [
        features[winner] - features[loser] for winner, loser in collect_rows(pairs_df)
    ]
    rows = [
        ((sign * diff).tolist(), float(sign > 0))
        for diff in feature_diffs
        for sign in (1, -1)
    ]
    symmetric_df = create_small_df(
        spark, rows, "gap array<double>, label double"
    ).coalesce(1)
    reference_model = LogisticRegression(
        regParam=quality.L2_PENALTY,
        fitIntercept=False,
        standardization=False,
        tol=0,
        maxIter=500,
    ).fit(symmetric_df.withColumn("features", array_to_vector("gap")))
    weights = quality.fit_ranker(make_documents_df(spark, CORPUS), pairs_df).weights
    assert (
        weights == pytest.approx(reference_model.coefficients.toArray(), abs=1e-3)
        and weights.max() > 0.5
    )


def test_threshold_minimizes_misclassification_cost_on_noisy_labels(spark):
    label_by_id = {n: int(n % 5 < 2 or n % 7 == 0) for n in range(150)}
    docs_df = make_documents_df(
        spark, [(n, generate_spam(n % 10, share=n % 5 / 4)) for n in range(200)]
    )
    scored_df = quality.score_documents(
        docs_df, make_labels_df(spark, label_by_id.items())
    ).filter("doc_id < 150")
    _, strengths, _, predicted = map(np.array, zip(*collect_sorted_rows(scored_df)))
    is_positive = np.array(list(label_by_id.values())) == 1

    def compute_cost(is_accepted: np.ndarray) -> float:
        return (
            0.7 * (is_positive & ~is_accepted).sum()
            + 0.3 * (~is_positive & is_accepted).sum()
        )

    assert (
        0
        < compute_cost(predicted == 1)
        == min(
            compute_cost(strengths >= threshold) for threshold in [*strengths, np.inf]
        )
    )


def test_pair_sampling_respects_max_pairs(labels):
    pairs = collect_rows(quality.sample_preference_pairs(labels, max_pairs=20))
    assert len(pairs) == 20 and all(
        winner % 4 and not loser % 4 for winner, loser in pairs
    )


@pytest.mark.parametrize("share", [0.0, 0.6, 1.0])
def test_reject_share_sets_threshold_to_corpus_quantile(spark, labels, share):
    scored_df = quality.score_documents(
        make_documents_df(spark, CORPUS), labels, reject_share=share
    )
    assert share * 120 - 3 <= scored_df.filter("predicted = 0").count() <= share * 120


def test_edge_case_scores_depend_only_on_text(spark, labels):
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, start=200),
        (None, generate_spam(0)),
        CORPUS[1],
        (300, generate_prose(1, 200_000)),
    ]
    invalid_labels_df = make_labels_df(
        spark, [(None, 1), (61, None), (62, 0), (62, 1), (999, 0)]
    )
    docs_df = with_columns_named(
        make_documents_df(spark, CORPUS + edge_case_rows),
        "score",
        "quality",
        "strength",
    )
    rows = quality.score_documents(docs_df, labels.union(invalid_labels_df)).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(CORPUS + edge_case_rows) and all(
        0 <= value <= 1 for value in scores.values()
    )
    assert scores[None] == scores[0] < 0.3 <= min(scores[62], scores[300])
    assert scores[200] == scores[201]


def test_filter_keeps_high_quality_rows_and_preserves_columns(spark, labels):
    docs_df = with_columns_named(make_documents_df(spark, CORPUS), "strength", "a.b")
    actual = collect_sorted_rows(quality.keep_good_documents(docs_df, labels))
    assert actual == [(n, text, "strength", "a.b") for n, text in CORPUS if n % 4]


@pytest.mark.parametrize("verdict", [0, 1])
def test_empty_text_predictions_follow_labelled_empty_texts(spark, labels, verdict):
    docs_df = make_documents_df(spark, [*CORPUS, *enumerate(["", None] * 3, start=200)])
    all_labels_df = labels.union(
        make_labels_df(spark, [(200, verdict), (201, verdict)])
    )
    unlabelled_df = quality.score_documents(docs_df, all_labels_df).filter(
        "doc_id > 201"
    )
    assert collect_rows(unlabelled_df.select("predicted")) == [(verdict,)] * 4


@pytest.mark.parametrize(
    "rows, known",
    [
        ([], [(1, 1)]),
        (CORPUS, []),
        (CORPUS, [(1, 1), (2, 1)]),
        (CORPUS, [(0, 0), (4, 0)]),
    ],
)
def test_accepts_all_documents_when_a_label_class_is_missing(spark, rows, known):
    scored_df = quality.score_documents(
        make_documents_df(spark, rows), make_labels_df(spark, known)
    )
    assert scored_df.filter("predicted = 1").count() == len(rows)


def test_features_cover_full_text_and_are_independent_of_batch():
    long_text = generate_prose(1, 50_000)
    texts = [*EDGE_CASE_TEXTS, long_text, f"{long_text} !!"]
    batched = text_features(pa.array(texts))
    unbatched = np.vstack(
        [text_features(pa.array([text], pa.string())) for text in texts]
    )
    assert batched.shape == (len(texts), N_FEATURES) and (batched == unbatched).all()
    assert batched[:2].sum(axis=1).tolist() == batched[:2, -1].tolist() == [1, 1]
    assert (batched[-1] != batched[-2]).any()
