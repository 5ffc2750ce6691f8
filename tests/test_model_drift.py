"""Tests for saved models with custom risk factors and for feature drift."""

import operator
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from faultlens import Tables, cli
from faultlens.domain import HIGH_TEMP, RISK_FACTORS, SUSPECT_LOT
from faultlens.jobs import scoring
from faultlens.models import factors
from faultlens.models.saved_model import SavedModel
from faultlens.plans.shared_sql import RUNS_WITH_PARENTS
from tests import factories as make
from tests.support import collect_rows, run_duckdb_query
from tests.test_scoring import DELIVERED_RUNS

CUSTOM_FACTORS = (
    "high_temp=temp_c ge 60; humid=humidity_pct gt 50; fast=data_rate_gbps ge 400"
)
CUSTOM_FEATURES_SQL = f"""
SELECT test_run_id, 1 - pass_fail AS failed, test_type, temp_c, ripple_mv, q_factor, eye_height_mv,
       rx_power_dbm, log10(if(ber < 1e-12, 1e-12, ber)) AS log10_ber,
       if(temp_c >= 60, 1, 0) AS high_temp, if(ripple_mv >= 35, 1, 0) AS high_ripple,
       if(calibration_date < DATE '2024-02-01', 1, 0) AS drift_station,
       if(optic_vendor = 'OptiCore', 1, 0) AS opti_vendor,
       if(humidity_pct > 50, 1, 0) AS humid, if(data_rate_gbps >= 400, 1, 0) AS fast
FROM {RUNS_WITH_PARENTS} JOIN linecard USING (linecard_id)
"""


def complete_rows(sql: str, folder: str) -> pd.DataFrame:
    columns, rows = run_duckdb_query(sql, folder)
    runs = pd.DataFrame(rows, columns=columns).dropna()
    return pd.get_dummies(runs, "test", columns=["test_type"], dtype=float)


@pytest.fixture(scope="module")
def model_dir(spark, sample_dir, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("model"))
    command = ["publish_failure_model", "--input", sample_dir, "--output", folder]
    args = cli.build_parser().parse_args([*command, "--factors", CUSTOM_FACTORS])
    args.run(spark, args)
    return folder


@pytest.mark.parametrize(
    "factor", [*RISK_FACTORS, replace(SUSPECT_LOT, value=" a=b; c ")]
)
def test_factor_serialization_round_trips(factor):
    parsed = factors.parse_factor(factor.flag, factors.serialize_factor(factor))
    assert replace(parsed, label=factor.label) == factor


@pytest.mark.parametrize(
    "text",
    [
        "",
        "x=temp_c ge",
        "x=temp_c ge hot",
        "x=temp_c >= 1",
        "x=no ge 1",
        "x=pass_fail eq 0",
    ],
)
def test_rejects_malformed_or_target_leaking_factor(text):
    with pytest.raises(ValueError):
        factors.parse_factors(text)


@pytest.mark.parametrize(
    "changes",
    [
        *(
            {"flag": name}
            for name in ("temp_c", "proba", "test_ict", "Hot", "high_ripple")
        ),
        {"compare": lambda value, threshold: value > threshold},
        {"compare": operator.contains},
        {"value": "75"},
    ],
)
def test_rejects_invalid_factor_before_reading_tables(changes):
    with pytest.raises(ValueError):
        SavedModel.train(
            Tables.of(), [replace(HIGH_TEMP, **changes), *RISK_FACTORS[1:]]
        )


def test_cli_reports_factor_validation_error(capsys):
    with pytest.raises(SystemExit):
        cli.main(["publish_failure_model", "--factors", "leak=failure_code eq UNKNOWN"])
    assert "leak cannot depend on failure_code" in capsys.readouterr().err


def test_custom_factors_are_fitted_saved_and_used_for_scoring(
    spark, model_dir, sample_dir
):
    model = SavedModel.load(spark, model_dir)
    runs = complete_rows(CUSTOM_FEATURES_SQL, sample_dir)
    features = runs.drop(columns=["test_run_id", "failed"])
    assert model.inputs.names == list(features) and (features.nunique() > 1).all()
    weights = pd.Series(model.fit.coefficients)
    proba = 1 / (1 + np.exp(-model.fit.intercept - features @ weights))

    design = np.c_[np.ones(len(runs)), features]
    penalty_mask = np.r_[0, np.ones(len(weights))]
    gradient = design.T @ (proba - runs.failed) + np.r_[0, weights]
    hessian = design.T * (proba * (1 - proba)).to_numpy() @ design + np.diag(
        penalty_mask
    )
    assert np.abs(np.linalg.solve(hessian, gradient)).max() < 1e-3

    scores = (
        model.score(Tables.open(spark, sample_dir))
        .select("test_run_id", "proba")
        .dropna()
    )
    assert dict(collect_rows(scores)) == pytest.approx(
        dict(zip(runs.test_run_id, proba))
    )


def test_training_data_has_no_drift(
    spark, model_dir, sample_dir, tmp_path, shared_session
):
    path_args = ["--model", model_dir, "--input", sample_dir, "--output", str(tmp_path)]
    assert cli.main(["model_drift", *path_args]) == 0
    runs = complete_rows(CUSTOM_FEATURES_SQL, sample_dir).assign(unseen_type=0.0)
    drift = spark.read.parquet(str(tmp_path / "model_drift.parquet")).collect()
    assert {row.feature for row in drift} == set(runs) - {"test_run_id", "failed"}
    for row in drift:
        expected = runs[row.feature].mean(), runs[row.feature].std(ddof=0), 0
        assert (
            row.training_mean,
            row.training_sd,
            row.log_odds_shift,
        ) == pytest.approx(expected)


def test_delivery_feature_shifts_sum_to_mean_log_odds_change(
    spark, sample_dir, tmp_path
):
    drift = scoring.delivery_drift(spark, sample_dir, str(tmp_path)).collect()
    model = SavedModel.load(spark, f"{tmp_path}/model")

    def mean_log_odds(folder: str) -> float:
        scores = model.score(Tables.open(spark, folder))
        return scores.agg(F.avg(F.expr("ln(proba / (1 - proba))"))).first()[0]

    change = mean_log_odds(f"{tmp_path}/tables") - mean_log_odds(sample_dir)
    assert (
        sum(row.log_odds_shift for row in drift) == pytest.approx(change)
        and abs(change) > 1e-4
    )
    means = complete_rows(DELIVERED_RUNS, sample_dir).mean(numeric_only=True)
    actual = {
        row.feature: row.current_mean for row in drift if row.feature != "unseen_type"
    }
    assert actual == pytest.approx(
        {name: means.get(name, 0) for name in model.inputs.names}
    )


def test_injected_drift_ranks_first_and_unseen_types_are_counted(
    spark, model_dir, tables_of
):
    runs = [
        make.run(ripple_mv=900.0, test_type=name)
        for name in ("ICT", "ICT", "ICT", "NEW")
    ]
    tables = tables_of(test_run=[*runs, make.run(ber=None, test_type="NEW")])
    drift = {
        row.feature: row
        for row in SavedModel.load(spark, model_dir).drift(tables).collect()
    }
    assert next(iter(drift)) == "ripple_mv" and drift["ripple_mv"].shift_sd > 10
    assert drift["test_ICT"].current_mean == 0.75
    assert drift["unseen_type"][-3:] == (0.25, None, 0)


def test_shifts_are_null_for_empty_input_or_unfitted_model(spark, tables_of):
    model = SavedModel.train(tables_of(test_run=[make.run(), make.run(temp_c=57.0)]))
    drift = model.drift(tables_of(test_run=[make.run(temp_c=59.0)]))
    drift_by_feature = {row.feature: row for row in drift.collect()}
    assert drift_by_feature["temp_c"][1:] == (None, 56, 1, 59, 3, None)
    assert drift_by_feature["ripple_mv"][1:] == (None, 18, 0, 18, None, None)
    assert {row[-3:] for row in collect_rows(model.drift(tables_of(test_run=[])))} == {
        (None,) * 3
    }
