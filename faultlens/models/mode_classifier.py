"""Predict the failure mode of every failed run with a classifier trained on labelled runs."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.domain import (
    FAILURE_MODES,
    RISK_FACTORS,
    SUSPECT_BUILD,
    TRAINING_CUTOFF,
    failed,
    log10_ber,
)
from faultlens.functions.dates import ntz_literal
from faultlens.models.encoding import z_scores
from faultlens.operators.enrich import get_flagged_runs
from faultlens.schema import MEASUREMENTS
from faultlens.session import materialize
from faultlens.sources.tables import Tables

FACTORS = (*RISK_FACTORS, SUSPECT_BUILD)
CATEGORICAL = ("test_type", "fw_version", "manufacturing_site")
# Clip z-scores to this magnitude so that an outlier cannot dominate a prediction.
Z_LIMIT = 4.0
# Scale the risk flags by this and the L2 penalty by its square. This regularizes readings and
# categories more strongly than the flags, which have a known link to the failure modes.
FLAG_SCALE = 5.0
MAX_ITERATIONS = 1_000


def classify_failures(
    tables: Tables,
    modes: Sequence[str] = FAILURE_MODES,
    train_before: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the most likely failure mode and its probability for each failed run.

    Runs labelled with one of ``modes`` are 'train' if they started before ``train_before`` and
    'test' otherwise; the rest are 'unlabelled'. A multinomial logistic regression is fitted on the
    training split only, and the failure code is never used as a feature.
    """
    known_mode = F.when(F.col("failure_code").isin(*modes), F.col("failure_code"))
    before_cutoff = F.col("start_ts") < ntz_literal(train_before)
    split = (
        F.when(known_mode.isNull(), "unlabelled")
        .when(before_cutoff, "train")
        .otherwise("test")
    )
    failure_tables = tables.replacing(test_run=tables.test_run.filter(failed()))
    meta_cols = ["test_run_id", "known_mode", "split"]
    # MLlib does not accept null or empty strings as category names.
    categories = [
        F.concat_ws("=", F.lit(name), name).alias(name) for name in CATEGORICAL
    ]
    runs = materialize(
        get_flagged_runs(failure_tables, FACTORS, CATEGORICAL, how="left")
        .withColumns({"known_mode": known_mode, "split": split, "ber": log10_ber()})
        .select(
            *meta_cols, *MEASUREMENTS, *categories, *(factor.flag for factor in FACTORS)
        )
    )

    is_train = F.col("split") == "train"
    counts = dict(sorted(runs.filter(is_train).groupBy("known_mode").count().collect()))
    classes = F.lit(list(counts)).cast("array<string>")
    if len(counts) < 2:
        scored_df = runs.withColumn(
            "chances", F.lit([1.0] * len(counts)).cast("array<double>")
        )
    else:
        label = F.array_position(classes, F.col("known_mode")) - 1
        features = runs.withColumn(
            "numbers", _build_numeric_vector(runs.filter(is_train))
        )
        model = _fit_pipeline(
            features.filter(is_train).withColumn("label", label), sum(counts.values())
        )
        scored_df = model.transform(features).withColumn(
            "chances", vector_to_array("probability")
        )

    confidence = F.array_max("chances")
    prediction = F.get(
        classes, (F.array_position("chances", confidence) - 1).cast("int")
    )
    return scored_df.select(
        *meta_cols, prediction.alias("predicted_mode"), confidence.alias("confidence")
    )


def _build_numeric_vector(train_df: DataFrame) -> Column:
    scores = z_scores(train_df, MEASUREMENTS).values()
    limit = F.lit(Z_LIMIT)
    readings = [F.greatest(F.least(z, limit), -limit) for z in scores]
    return array_to_vector(
        F.array(*(F.col(f.flag) * FLAG_SCALE for f in FACTORS), *readings)
    )


def _fit_pipeline(train_df: DataFrame, n_rows: int) -> PipelineModel:
    """Fit the pipeline. Sparse one-hot encoding keeps per-row cost independent of cardinality."""
    index_cols, onehot_cols = (
        [f"{name}_{suffix}" for name in CATEGORICAL] for suffix in ("no", "vector")
    )
    stages = [
        StringIndexer(
            inputCols=CATEGORICAL,
            outputCols=index_cols,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=onehot_cols, dropLast=False),
        VectorAssembler(inputCols=["numbers", *onehot_cols], outputCol="features"),
        LogisticRegression(
            family="multinomial",
            regParam=FLAG_SCALE**2 / n_rows,
            standardization=False,
            tol=1e-3,
            maxIter=MAX_ITERATIONS,
        ),
    ]
    model = Pipeline(stages=stages).fit(train_df)
    if model.stages[-1].summary.totalIterations >= MAX_ITERATIONS:
        raise ArithmeticError(f"no convergence after {MAX_ITERATIONS} iterations")
    return model
