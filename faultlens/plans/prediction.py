"""Reports for each stage of the failure model pipeline and for the other ML models."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.domain import HIGH_RIPPLE, HIGH_TEMP, failed
from faultlens.models import clusters, failure_model, mode_classifier, return_risk
from faultlens.models.encoding import materialize_for_mllib
from faultlens.models.logistic import LogisticModel
from faultlens.operators import evaluation, sampling
from faultlens.schema import MEASUREMENTS
from faultlens.session import materialize
from faultlens.sources.tables import Tables


def model_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test runs that have all measurements required by the failure model."""
    return failure_model.build_model_base(Tables.open(spark, data_dir))


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure model's label and features for each eligible run."""
    features_df = _materialize_features(spark, data_dir)
    encoder = failure_model.fit_test_type_category(features_df)
    return encoder.with_place(features_df, "place").select(
        *features_df.drop(encoder.column).columns,
        encoder.indicator_array(F.col("place")).alias("test_dummies"),
        F.concat(F.lit(encoder.prefix), encoder.column).alias("test_feature"),
    )


def sparse_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each eligible run's label and sparse feature vector as size, indices and values."""
    features_df = _materialize_features(spark, data_dir)
    df = failure_model.with_feature_vector(
        features_df, failure_model.model_inputs(features_df)
    )
    return df.select("test_run_id", "y_fail", "features.*").drop("type")


def one_hot(
    spark: SparkSession, data_dir: str, form: Literal["columns", "sparse"] = "columns"
) -> DataFrame:
    """One-hot encode each run's test type as a 0/1 column per observed type or a sparse vector."""
    runs_df = Tables.open(spark, data_dir).test_run
    key = "test_run_id"
    encoder = failure_model.fit_test_type_category(runs_df)
    if form == "columns":
        return runs_df.select(key, *encoder.indicator_columns(taken=[key]))
    vector = encoder.indicator_vector(F.col("place")).alias("test_types")
    return materialize_for_mllib(
        encoder.with_place(runs_df, "place").select(key, vector), "test_types"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign test runs to a 75/25 train/test split, stratified by pass/fail label."""
    runs_df = Tables.open(spark, data_dir).test_run
    labelled_df = runs_df.select("test_run_id", failed().cast("int").alias("y_fail"))
    return sampling.stratified_split(labelled_df, "y_fail", "test_run_id")


def fit_driver_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the failure model on all eligible runs and return its coefficients and odds ratios."""
    _, model = _fit_on_all_runs(spark, data_dir)
    return failure_model.build_coefficient_table(spark, model)


def rank_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest and ten lowest coefficients as bar chart series."""
    return failure_model.select_top_coefficients(fit_driver_model(spark, data_dir))


def score_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model on all eligible runs and return their in-sample failure probabilities."""
    features_df, model = _fit_on_all_runs(spark, data_dir)
    scored_df = failure_model.score_runs(model, features_df)
    return scored_df.select("test_run_id", "y_fail", "proba", "predicted")


def model_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure model's gains table by score decile on the holdout set."""
    holdout_df = failure_model.fit_and_score(Tables.open(spark, data_dir)).held_out
    return evaluation.gains_table(holdout_df, failure_model.is_failure(), "proba")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of each measurement as a univariate predictor of failure."""
    return evaluation.roc_auc(
        Tables.open(spark, data_dir).test_run, failed(), MEASUREMENTS
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rule "high temperature or high ripple" as a failure classifier."""
    rule = HIGH_TEMP.holds() | HIGH_RIPPLE.holds()
    return evaluation.classification_report(
        Tables.open(spark, data_dir).test_run, failed(), rule
    )


def failure_mode_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a failure mode for every failed run, including runs with no failure code."""
    return mode_classifier.classify_failures(Tables.open(spark, data_dir))


def return_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each unit's probability of being returned with a fault within 180 days."""
    return return_risk.predict_return_risk(Tables.open(spark, data_dir))


def failure_signature_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed runs into five clusters by measurement similarity."""
    return clusters.cluster_failure_signatures(Tables.open(spark, data_dir).test_run)


def _materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(failure_model.build_model_features(model_base(spark, data_dir)))


def _fit_on_all_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, LogisticModel | None]:
    features_df = _materialize_features(spark, data_dir)
    inputs = failure_model.model_inputs(features_df)
    return features_df, failure_model.fit_failure_model(features_df, inputs)
