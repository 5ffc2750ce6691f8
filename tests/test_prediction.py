import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from faultlens import Tables
from faultlens.models import clusters, failure_model, mode_classifier, return_risk
from faultlens.operators.enrich import UNIT_RISK_FLAGS, with_unit_risks
from faultlens.plans import prediction, root_cause
from tests.factories import (
    failed_run,
    field_return,
    minimal_plant,
    run,
    unit,
    write_tables,
)
from tests.support import assert_same_rows, collect_rows, collect_sorted_rows


def pairwise_auc(scores, labels):
    """Return ROC AUC: the fraction of positive-negative pairs ranked correctly (ties count half)."""
    score_diffs = np.subtract.outer(
        np.asarray(scores[labels == 1]), np.asarray(scores[labels == 0])
    )
    return (np.sign(score_diffs).mean() + 1) / 2


def build_design_matrix(features):
    columns = [*failure_model.READINGS, *failure_model.FLAGS]
    design = features[columns].join(pd.get_dummies(features.test_feature)).astype(float)
    return design.assign(intercept=1.0)


def newton_step(design, labels, weights):
    """Return the Newton step for L2-regularized log loss; the last weight is the intercept."""
    x = np.asarray(design)
    ridge = np.diag([1.0] * (len(weights) - 1) + [0.0])
    proba = 1 / (1 + np.exp(-x @ weights))
    gradient = x.T @ (proba - labels) + ridge @ weights
    return np.linalg.solve((x.T * proba * (1 - proba)) @ x + ridge, gradient)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_coefficients_are_optimal_and_ranked(spark, folder, request):
    folder = request.getfixturevalue(folder)
    features = prediction.model_features(spark, folder).toPandas()
    fitted = prediction.fit_driver_model(spark, folder)
    coef_table = fitted.toPandas().set_index("feature")
    design = build_design_matrix(features)
    step = newton_step(
        design, features.y_fail, coef_table.coef[design.columns].to_numpy()
    )
    assert np.abs(step).max() < 1e-4
    assert list(coef_table.odds_ratio) == pytest.approx(list(np.exp(coef_table.coef)))

    scored = features.merge(prediction.score_runs(spark, folder).toPandas())
    assert list(scored.proba) == pytest.approx(
        list(1 / (1 + np.exp(-design @ coef_table.coef)))
    )

    ranked = coef_table.drop("intercept").sort_values("coef_rank")
    assert ranked.coef.is_monotonic_decreasing
    top_coefs = collect_sorted_rows(failure_model.select_top_coefficients(fitted))
    assert [row[2] for row in top_coefs] == [*ranked.index[-10:], *ranked.index[:10]]


def test_one_hot_creates_unique_column_per_test_type(spark, tmp_path):
    types = ["AUDIT 2.0", "ICT", "ict", "run_id"]
    runs = [run(test_run_id=n, test_type=name) for n, name in enumerate(types)]
    encoded = prediction.one_hot(spark, write_tables(tmp_path, test_run=runs))
    assert encoded.columns[1:] == [
        "test_AUDIT 2.0",
        "test_ICT",
        "test_ict_",
        "test_run_id_",
    ]
    assert collect_sorted_rows(encoded) == [
        (n, *row) for n, row in enumerate(np.eye(4, dtype=int))
    ]


def test_top_risk_decile_has_lift_above_two(spark, sample_dir):
    bands = prediction.model_gains(spark, sample_dir).toPandas().sort_values("band")
    assert list(bands.band) == list(range(1, 11))
    assert bands.test_runs.max() - bands.test_runs.min() <= 3
    assert list(bands.cumulative_recall) == pytest.approx(
        bands.fails.cumsum() / bands.fails.sum()
    )
    assert bands.cumulative_recall.iloc[0] > 0.2


def test_mode_classifier_outperforms_majority_class_per_flag_combination(
    spark, sample_dir
):
    runs = prediction.failure_mode_classifier(spark, sample_dir).toPandas()
    runs = runs.merge(root_cause.driver_flags(spark, sample_dir).toPandas())
    by_flags = runs[runs.split == "train"].groupby(list(failure_model.FLAGS))
    baseline = by_flags.known_mode.agg(lambda modes: modes.mode()[0]).reset_index(
        name="commonest"
    )
    test = runs[runs.split == "test"].merge(baseline, how="left")
    assert (
        test.known_mode.eq(test.predicted_mode).sum()
        > test.known_mode.eq(test.commonest).sum()
    )
    assert runs.confidence.between(0.2, 1).all()


def test_mode_classifier_fits_on_train_split_only_and_predicts_all_splits(tables_of):
    holdout_ts = datetime(2025, 3, 1)
    high_temp = {"temp_c": 90.0}
    runs = [failed_run(failure_code="THERMAL_DRIFT", **high_temp) for _ in range(8)]
    runs += [
        failed_run(failure_code="VOLTAGE_RIPPLE", ripple_mv=50.0) for _ in range(8)
    ]
    runs += [
        failed_run(failure_code="FW_REGRESSION", start_ts=holdout_ts, **high_temp)
        for _ in range(30)
    ]
    runs += [
        failed_run(
            unit_serial="?", station_id=9, ber=None, test_type="NEW", **high_temp
        ),
        run(),
    ]
    predictions = mode_classifier.classify_failures(tables_of(test_run=runs))
    assert collect_sorted_rows(
        predictions.groupBy("split", "known_mode", "predicted_mode").count()
    ) == [
        ("test", "FW_REGRESSION", "THERMAL_DRIFT", 30),
        ("train", "THERMAL_DRIFT", "THERMAL_DRIFT", 8),
        ("train", "VOLTAGE_RIPPLE", "VOLTAGE_RIPPLE", 8),
        ("unlabelled", None, "THERMAL_DRIFT", 1),
    ]


def test_mode_classifier_fits_many_test_types_and_raises_on_nonconvergence(
    tables_of, monkeypatch
):
    codes = ["THERMAL_DRIFT", "VOLTAGE_RIPPLE"]
    runs = [
        failed_run(test_type=f"T{n}", failure_code=codes[n % 2]) for n in range(2_500)
    ]
    predictions = mode_classifier.classify_failures(tables_of(test_run=runs))
    assert predictions.where("predicted_mode = known_mode").count() == 2_500
    monkeypatch.setattr(mode_classifier, "MAX_ITERATIONS", 1)
    with pytest.raises(ArithmeticError):
        mode_classifier.classify_failures(tables_of(test_run=runs))


@pytest.mark.parametrize(
    "code, expected",
    [("UNKNOWN", (None, None)), ("FW_REGRESSION", ("FW_REGRESSION", 1.0))],
)
def test_mode_prediction_is_constant_with_fewer_than_two_classes(
    tables_of, code, expected
):
    tables = tables_of(test_run=[failed_run(failure_code=code), failed_run()])
    predictions = mode_classifier.classify_failures(tables).select(
        "predicted_mode", "confidence"
    )
    assert collect_rows(predictions) == [expected] * 2


def test_return_risk_outperforms_flag_count_baseline_on_test_split(
    spark, large_sample_dir
):
    tables = Tables.open(spark, large_sample_dir)
    scored = return_risk.predict_return_risk(tables).toPandas()
    assert len(scored) == tables.built_unit.count()
    units = with_unit_risks(tables.built_unit, tables).toPandas()
    test = scored[scored.split == "test"].merge(units)
    flag_counts = test[list(UNIT_RISK_FLAGS)].sum(axis=1)
    assert pairwise_auc(test.risk, test.returned) > pairwise_auc(
        flag_counts, test.returned
    )


def test_returned_label_requires_fault_within_180_days(tables_of):
    returns = [field_return(days, unit_serial=str(days)) for days in (0, 1, 180, 181)]
    returns.append(field_return(unit_serial="nff", repair_action="NFF"))
    units = [unit(row["unit_serial"], supplier_lot_id=9) for row in returns]
    scored = return_risk.predict_return_risk(
        tables_of(built_unit=units, field_return=returns)
    ).collect()
    assert {row.unit_serial for row in scored if row.returned} == {"1", "180"}
    assert [row.risk for row in scored] == pytest.approx([0.4] * 5)


def standardized_failures(folder):
    runs = (
        pd.read_parquet(f"{folder}/test_run.parquet")
        .set_index("test_run_id")
        .sort_index()
    )
    points = runs[runs.pass_fail == 0][clusters.SIGNATURE].dropna()
    points["ber"] = np.log10(np.maximum(points.ber, 1e-12))
    return ((points - points.mean()) / points.std(ddof=0)).to_numpy()


def best_cost_of_restarts(points, restarts=40):
    rng, costs = np.random.default_rng(0), []
    for _ in range(restarts):
        centroids = rng.choice(points, 5, replace=False)
        for _ in range(40):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = (
                pd.DataFrame(points)
                .groupby(sq_distances.argmin(axis=1))
                .mean()
                .to_numpy()
            )
        costs.append(sq_distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir", "awkward_dir"])
def test_clustering_converges_to_near_optimal_cost(spark, folder, request):
    folder = request.getfixturevalue(folder)
    points = standardized_failures(folder)
    clustered = (
        prediction.failure_signature_clusters(spark, folder)
        .orderBy("test_run_id")
        .toPandas()
    )
    labels = clustered.cluster_no.to_numpy() - 1
    centroids = pd.DataFrame(points).groupby(labels).mean().to_numpy()
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert len(centroids) == 5
    assert list(np.bincount(labels)) == sorted(np.bincount(labels), reverse=True)
    assert list(clustered.distance) == pytest.approx(
        distances[np.arange(len(labels)), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (clustered.distance**2).sum() <= 1.05 * best_cost_of_restarts(points)


def test_clustering_is_independent_of_partitioning(spark, sample_dir):
    runs = Tables.open(spark, sample_dir).test_run
    first, second = (
        collect_rows(clusters.cluster_failure_signatures(df))
        for df in (runs, runs.repartition(5))
    )
    assert_same_rows(first, second)


def test_cluster_count_does_not_exceed_distinct_points(tables_of):
    runs = [failed_run(temp_c=temp) for temp in (50.1, 90.3, 90.3, 90.3, None)]
    clustered = clusters.cluster_failure_signatures(
        tables_of(test_run=runs).test_run
    ).orderBy("test_run_id")
    assert [row.cluster_no for row in clustered.collect()] == [2, 1, 1, 1]
    assert max(row.distance for row in clustered.collect()) < 1e-12


def test_clustering_raises_on_nonconvergence(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(clusters, "MAX_ITERATIONS", 1)
    with pytest.raises(ArithmeticError, match="not settled"):
        prediction.failure_signature_clusters(spark, sample_dir)
