"""The interpretable failure model: a logistic regression of test failure on readings and flags.

Features are not scaled, so a coefficient is the change in log odds per degree, per
millivolt or per flag.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from faultlens.domain import RISK_FACTORS, RiskFactor, failed, log10_ber
from faultlens.models.encoding import Category
from faultlens.models.logistic import (
    Features,
    LogisticModel,
    fit_logistic,
    with_probability,
)
from faultlens.operators.enrich import join_run_attributes, with_flags
from faultlens.operators.sampling import stratified_split
from faultlens.session import materialize, run_concurrently, create_small_df
from faultlens.sources.tables import Tables

RAW_READINGS = ("temp_c", "ripple_mv", "q_factor", "eye_height_mv", "rx_power_dbm")
READINGS = (*RAW_READINGS, "log10_ber")
FLAGS = tuple(factor.flag for factor in RISK_FACTORS)
# Station and lot columns required to compute the flags.
CONTEXT_COLUMNS = ("calibration_date", "optic_vendor")
TEST_TYPE_PREFIX = "test_"
DECISION_THRESHOLD = 0.5
TOP_N_COEFFICIENTS = 10

COEFFICIENT_SCHEMA = "feature string, coef double, coef_rank int, in_top_ten boolean, in_bottom_ten boolean"


@dataclass(frozen=True)
class TrainingResult:
    """The feature spec, the fitted model and all runs with their split and score.

    ``model`` is None unless the training set contains both classes.
    """

    inputs: Features
    model: LogisticModel | None
    scored: DataFrame

    @property
    def held_out(self) -> DataFrame:
        return self.scored.filter(F.col("split") == "test")


def get_context_columns(factors: Sequence[RiskFactor]) -> list[str]:
    """Return ``CONTEXT_COLUMNS`` plus any other columns that the factors reference."""
    return list(
        dict.fromkeys([*CONTEXT_COLUMNS, *(factor.column for factor in factors)])
    )


def build_model_base(
    tables: Tables, factors: Sequence[RiskFactor] = RISK_FACTORS
) -> DataFrame:
    """Select runs that have all required readings and a matching unit, lot and station."""
    context_cols = get_context_columns(factors)
    reading_cols = [*RAW_READINGS, "ber"]
    columns = dict.fromkeys(
        ["test_run_id", "pass_fail", "test_type", *reading_cols, *context_cols]
    )
    return (
        join_run_attributes(tables, context_cols)
        .dropna(subset=reading_cols)
        .select(*columns)
    )


def with_derived_inputs(
    runs: DataFrame, factors: Sequence[RiskFactor] = RISK_FACTORS
) -> DataFrame:
    """Add the flags and ``log10_ber``. Requires the columns in ``get_context_columns(factors)``."""
    return with_flags(runs, factors).withColumn("log10_ber", log10_ber())


def build_model_features(
    base_df: DataFrame, factors: Sequence[RiskFactor] = RISK_FACTORS
) -> DataFrame:
    """Return the ``y_fail`` label, ``READINGS``, flags and test type for each base run."""
    runs = with_derived_inputs(base_df, factors).withColumn(
        "y_fail", failed().cast("int")
    )
    return runs.select(
        "test_run_id", "y_fail", *READINGS, *(f.flag for f in factors), "test_type"
    )


def fit_test_type_category(runs: DataFrame) -> Category:
    return Category.of(runs, "test_type", TEST_TYPE_PREFIX)


def model_inputs(features: DataFrame) -> Features:
    """Build the feature spec: readings, flags and one indicator per observed test type."""
    return build_feature_spec(fit_test_type_category(features))


def build_feature_spec(
    test_types: Category, factors: Sequence[RiskFactor] = RISK_FACTORS
) -> Features:
    return Features(
        continuous={name: F.col(name) for name in READINGS},
        discrete={factor.flag: F.col(factor.flag) for factor in factors},
        category=test_types,
    )


def with_feature_vector(
    features: DataFrame, inputs: Features, output_col: str = "features"
) -> DataFrame:
    """Add a sparse feature vector, whose storage does not grow with the number of test types."""
    vector = inputs.category.indicator_vector(
        F.col("_place"), list(inputs.columns.values())
    )
    return inputs.with_place(features).select(
        *features.columns, vector.alias(output_col)
    )


def is_failure() -> Column:
    return F.col("y_fail") == 1


def fit_failure_model(
    train: DataFrame, inputs: Features, penalty: float = 1.0
) -> LogisticModel | None:
    """Fit on materialized ``build_model_features`` rows. Return None unless both classes occur."""
    return fit_logistic(train, is_failure(), inputs, penalty)


def score_runs(
    model: LogisticModel | None,
    features: DataFrame,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Add the failure probability ``proba`` and 0/1 label ``predicted``; null without a model."""
    scored_df = with_probability(features, model, "proba")
    return scored_df.withColumn("predicted", (F.col("proba") >= threshold).cast("int"))


def fit_and_score(tables: Tables) -> TrainingResult:
    """Fit on a stratified 75% split of the eligible runs, then score all eligible runs."""
    features = materialize(build_model_features(build_model_base(tables)))
    split = partial(stratified_split, features, "y_fail", "test_run_id")
    runs, inputs = run_concurrently(
        features.sparkSession, [split, partial(model_inputs, features)]
    )
    model = fit_failure_model(runs.filter(F.col("split") == "train"), inputs)
    return TrainingResult(inputs, model, score_runs(model, runs))


def rank_coefficients(model: LogisticModel | None) -> list[tuple[str, float]]:
    """Return (feature, coefficient) pairs sorted by descending coefficient, then by name."""
    coefficients = model.coefficients if model else {}
    return sorted(coefficients.items(), key=lambda item: (-item[1], item[0]))


def build_coefficient_table(
    spark: SparkSession, model: LogisticModel | None
) -> DataFrame:
    """Return ranked coefficients with odds ratios, then the intercept; empty without a model.

    The top and bottom ten are flagged regardless of sign, and a feature can be in both groups.
    """
    ranked = rank_coefficients(model)
    bottom_cutoff = len(ranked) - TOP_N_COEFFICIENTS
    rows = [
        (name, coef, rank, rank <= TOP_N_COEFFICIENTS, rank > bottom_cutoff)
        for rank, (name, coef) in enumerate(ranked, start=1)
    ]
    if model:
        rows.append(("intercept", model.intercept, None, False, False))
    df = create_small_df(spark, rows, COEFFICIENT_SCHEMA)
    return df.select(
        "feature", "coef", F.exp("coef").alias("odds_ratio"), *df.columns[2:]
    )


def select_top_coefficients(coefficients: DataFrame) -> DataFrame:
    """Return the flagged ``build_coefficient_table`` rows, one per feature and ``side``."""
    sides = F.array(
        F.when(F.col("in_top_ten"), "top"), F.when(F.col("in_bottom_ten"), "bottom")
    )
    side = F.explode(F.array_compact(sides)).alias("side")
    return coefficients.select(
        side, F.col("coef_rank").alias("rank"), "feature", "coef"
    )


def format_report(
    model: LogisticModel, auc: float, class_metrics: Sequence[Row]
) -> list[str]:
    """Format the report as lines of text; ``class_metrics`` are ``classification_report`` rows."""
    ranked = rank_coefficients(model)
    width = max(len(name) for name, _ in ranked)

    def format_coefficients(
        title: str, coefficients: list[tuple[str, float]]
    ) -> list[str]:
        rows = [f"{name:>{width}} {coef:>10.6f}" for name, coef in coefficients]
        return [title, f"{'feature':>{width}} {'coef':>10}", *rows, ""]

    def format_row(label: str, *cells: object) -> str:
        return " ".join([f"{label:>12}", *(f"{cell:>9}" for cell in cells)])

    def format_metrics(row: Row) -> str:
        scores = ("" if score is None else f"{score:.2f}" for score in row[1:4])
        return format_row(row.label, *scores, row.support)

    return [
        f"AUC: {auc:.4f}",
        "",
        *format_coefficients("Top positive drivers:", ranked[:TOP_N_COEFFICIENTS]),
        *format_coefficients("Top negative drivers:", ranked[-TOP_N_COEFFICIENTS:]),
        f"Classification report (threshold={DECISION_THRESHOLD}):",
        format_row("", "precision", "recall", "f1-score", "support"),
        "",
        *map(format_metrics, class_metrics[:2]),
        "",
        *map(format_metrics, class_metrics[2:]),
    ]
