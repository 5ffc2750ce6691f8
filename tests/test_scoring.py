"""Tests for failure model persistence, scoring and sparse feature encoding."""

import math

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from faultlens import cli
from faultlens.jobs import refresh_sql, scoring
from faultlens.models import failure_model, saved_model
from faultlens.models.encoding import Category, materialize_for_mllib
from faultlens.models.saved_model import SavedModel
from faultlens.plans import prediction
from faultlens.plans.shared_sql import RISK_FLAGS
from faultlens.session import create_small_df
from faultlens.sources.store import TableStore
from tests import factories as make
from tests.support import (
    assert_same_rows,
    collect_rows,
    get_shuffle_metrics,
    collect_sorted_rows,
    run_duckdb_query,
    stopping_at,
)

DELIVERED_RUNS = f"""
WITH {refresh_sql.VALIDATED_LINES}
SELECT r.position, r.unit_serial, test_type, temp_c, ripple_mv, q_factor, eye_height_mv,
       rx_power_dbm, log10(if(ber < 1e-12, 1e-12, ber)) AS log10_ber, {RISK_FLAGS}
FROM test_run_lines r
JOIN built_unit_lines u ON u.loaded AND u.unit_serial = r.unit_serial
JOIN supplier_lot_lines l ON l.position = u.supplier_lot_id
JOIN station_lines s ON s.position = r.station_id
WHERE r.loaded
"""


@pytest.fixture(scope="module")
def published(spark, sample_dir, tmp_path_factory) -> tuple[str, dict[str, float]]:
    """Return the published sample model's directory and the coefficients of an unsaved fit."""
    model_dir = str(tmp_path_factory.mktemp("model"))
    scoring.publish_failure_model(spark, sample_dir, model_dir)
    coefficients_df = prediction.fit_driver_model(spark, sample_dir)
    return model_dir, dict(collect_rows(coefficients_df.select("feature", "coef")))


def test_loaded_model_matches_fitted_coefficients(spark, published):
    model_dir, weights = published
    model = SavedModel.load(spark, model_dir)
    assert {
        "intercept": model.fit.intercept,
        **model.fit.coefficients,
    } == pytest.approx(weights)
    assert "BURNIN" in model.inputs.category.values


@pytest.mark.parametrize("delivery", ["sample_dir", "awkward_dir"])
def test_delivery_scores_match_logistic_formula(
    spark, published, delivery, request, tmp_path
):
    (model_dir, weights), delivery = published, request.getfixturevalue(delivery)
    columns, runs = run_duckdb_query(DELIVERED_RUNS, delivery)

    def build_expected_row(
        key: int, serial: str, test_type: str, *features: float | None
    ) -> tuple:
        is_unseen = f"test_{test_type}" not in weights
        if None in features:
            return key, serial, test_type, "incomplete", is_unseen, None, None
        margin = weights["intercept"] + weights.get(f"test_{test_type}", 0)
        margin += sum(
            weights[name] * value for name, value in zip(columns[3:], features)
        )
        proba = 1 / (1 + math.exp(min(-margin, 700)))
        return key, serial, test_type, "scored", is_unseen, proba, int(proba >= 0.5)

    actual = collect_rows(
        scoring.score_delivery(spark, model_dir, delivery, str(tmp_path))
    )
    assert {row[3] for row in actual} == {"scored", "incomplete"}
    assert_same_rows(actual, [build_expected_row(*row) for row in runs])


def test_scoring_handles_unseen_types_and_ignores_labels(
    spark, published, tmp_path, shared_session
):
    runs = [make.run(), make.failed_run(), "broken", make.run(test_type="NEW")]
    runs.append(make.run(ripple_mv=900.0))
    delivery = make.write_delivery(tmp_path / "in", test_run=runs)
    out_dir = tmp_path / "out"
    path_args = ["--model", published[0], "--output", str(out_dir)]
    assert cli.main(["score_delivery", "--input", delivery, *path_args]) == 0
    delivery_scores = collect_sorted_rows(
        spark.read.parquet(str(out_dir / "scores.parquet"))
    )
    passed, failed, unseen, high_ripple = (row[3:] for row in delivery_scores)
    assert [row[0] for row in delivery_scores] == [1, 2, 4, 5] and passed == failed
    assert (unseen[:2], passed[1], passed[3], high_ripple[3]) == (
        ("scored", True),
        False,
        0,
        1,
    )
    odds = [proba / (1 - proba) for proba in (passed[2], unseen[2])]
    assert math.log(odds[0] / odds[1]) == pytest.approx(published[1]["test_ICT"])
    assert (
        TableStore(spark, str(out_dir / "tables")).read("quarantine").first().line_text
        == "broken"
    )

    assert (
        cli.main(["score_stored_runs", "--input", str(out_dir / "tables"), *path_args])
        == 0
    )
    assert (
        collect_sorted_rows(spark.read.parquet(str(out_dir / "scores.parquet")))
        == delivery_scores
    )


def test_training_without_failures_saves_categories_but_yields_null_scores(
    spark, tmp_path
):
    train_runs = [
        make.run(),
        make.run(test_type=""),
        make.failed_run(test_type="NEW", ber=None),
    ]
    train_dir = make.write_tables(
        tmp_path / "in", **make.minimal_plant(), test_run=train_runs
    )
    runs = [make.run(), make.run(test_type="NEW"), make.run(q_factor=None)]
    delivery = make.write_delivery(tmp_path / "new", test_run=runs)
    scores_df = scoring.publish_and_score(
        spark, train_dir, str(tmp_path / "out"), delivery
    )
    assert [row[3:] for row in collect_sorted_rows(scores_df)] == [
        ("no_model", False, None, None),
        ("no_model", True, None, None),
        ("incomplete", False, None, None),
    ]
    assert SavedModel.load(spark, f"{tmp_path}/out/model").inputs.category.values == [
        "",
        "ICT",
    ]


def test_interrupted_publish_preserves_previous_model(spark, published, empty_dir):
    with stopping_at(TableStore, "commit"):
        scoring.publish_failure_model(spark, empty_dir, published[0])
    assert SavedModel.load(spark, published[0]).fit is not None


def test_load_raises_on_missing_model_or_feature_mismatch(
    spark, published, tmp_path, monkeypatch
):
    with pytest.raises(FileNotFoundError):
        SavedModel.load(spark, str(tmp_path))
    monkeypatch.setattr(saved_model, "BER_FLOOR", 1e-9)
    with pytest.raises(ValueError, match="other features"):
        SavedModel.load(spark, published[0])


def test_sparse_one_hot_encoding_matches_dense(spark, awkward_dir):
    dense = {
        key: list(values)
        for key, *values in collect_rows(prediction.one_hot(spark, awkward_dir))
    }
    sparse = dict(prediction.one_hot(spark, awkward_dir, "sparse").collect())
    assert {key: vector.toArray().tolist() for key, vector in sparse.items()} == dense
    assert {(type(vector), len(vector.indices)) for vector in sparse.values()} == {
        (SparseVector, 1)
    }


def test_sparse_row_size_is_independent_of_cardinality(spark):
    def measure_bytes_per_row(n_types: int) -> float:
        df = spark.range(5_000).selectExpr("id", f"string(id % {n_types}) AS test_type")
        category = Category.of(df, "test_type", "test_")
        vectors_df = category.with_place(df, "place").select(
            category.indicator_vector(F.col("place"))
        )
        return get_shuffle_metrics(vectors_df.repartition(2))[0].n_bytes / 5_000

    assert measure_bytes_per_row(2) == measure_bytes_per_row(5_000) < 200


def test_feature_vector_scores_match_saved_model_margins(spark, published):
    model = SavedModel.load(spark, published[0])
    schema = ", ".join(
        [*(f"{name} double" for name in model.inputs.columns), "test_type string"]
    )
    df = create_small_df(
        spark, [[*range(10), name] for name in ("ICT", "NEW", None)], schema
    )
    vectors_df = failure_model.with_feature_vector(df, model.inputs)
    scored_rows = failure_model.score_runs(
        model.fit, materialize_for_mllib(vectors_df, "features")
    ).collect()
    weights = [model.fit.coefficients[name] for name in model.inputs.names]
    assert sorted(len(row.features.indices) for row in scored_rows) == [10, 10, 11]
    for row in scored_rows:
        margin = model.fit.intercept + row.features.dot(weights)
        assert row.proba == pytest.approx(1 / (1 + math.exp(-margin)))
