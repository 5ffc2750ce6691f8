"""Jobs that train and publish the failure model, then reuse it to score other test runs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from faultlens.domain import RiskFactor
from faultlens.jobs.refresh import load_delivery, read_keyed
from faultlens.models.factors import merge_with_standard_factors
from faultlens.models.saved_model import SavedModel
from faultlens.session import new_shared_folder, run_concurrently
from faultlens.sources import reports
from faultlens.sources.store import TableStore
from faultlens.sources.tables import Tables

SCORES = "scores"
DRIFT = "model_drift"


def publish_failure_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    factors: Sequence[RiskFactor] = (),
) -> DataFrame:
    """Fit the failure model on all usable runs and save it for downstream scoring jobs.

    ``factors`` extend the standard risk flags, overriding any with the same name. The command-line
    format is "high_temp=temp_c ge 70;humid=humidity_pct ge 60". Factors are saved with the model,
    so they do not need to be passed again at scoring time.

    Returns the saved terms: the intercept, each feature with its definition, and each test type.
    """
    model = SavedModel.train(
        Tables.open(spark, input_dir), merge_with_standard_factors(factors)
    )
    return model.save(spark, output_dir or new_shared_folder(spark, "failure-model"))


def score_delivery(
    spark: SparkSession, model_dir: str, delivery_dir: str, output_dir: str
) -> DataFrame:
    """Load a delivery and score its test runs with a saved model; write and return the scores.

    The delivery is validated as in a full refresh, and its tables and quarantine are written to
    ``tables/``. Risk flags are derived from the delivery's own units, lots and stations.
    """
    scores_df = SavedModel.load(spark, model_dir).score(
        _load_delivery_tables(spark, delivery_dir, output_dir)
    )
    return reports.write_table(scores_df, output_dir, SCORES)


def score_stored_runs(
    spark: SparkSession, model_dir: str, data_dir: str, output_dir: str
) -> DataFrame:
    """Score the test runs in ``data_dir`` with a saved model; write and return the scores."""
    scores_df = SavedModel.load(spark, model_dir).score(Tables.open(spark, data_dir))
    return reports.write_table(scores_df, output_dir, SCORES)


def publish_and_score(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Train the failure model on the stored tables, save it to ``model/``, and score a delivery.

    ``delivery_dir`` defaults to ``input_dir``.
    """
    target_dir = output_dir or new_shared_folder(spark, "scoring")
    publish_failure_model(spark, input_dir, f"{target_dir}/model")
    return score_delivery(
        spark, f"{target_dir}/model", delivery_dir or input_dir, target_dir
    )


def model_drift(
    spark: SparkSession, model_dir: str, data_dir: str, output_dir: str
) -> DataFrame:
    """Measure a saved model's feature drift on ``data_dir`` and its effect on the scores.

    Writes and returns one row per feature: its training and current means, the shift in standard
    deviations, and its contribution to the change in the runs' mean log odds of failure.
    """
    drift_df = SavedModel.load(spark, model_dir).drift(Tables.open(spark, data_dir))
    return reports.write_table(drift_df, output_dir, DRIFT)


def delivery_drift(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Report feature drift between the stored runs and a delivery as a ``model_drift`` table.

    The model trained on the stored tables is saved to ``model/``, and the validated delivery to
    ``tables/``. ``delivery_dir`` defaults to ``input_dir``.
    """
    target_dir = output_dir or new_shared_folder(spark, "drift")
    publish_model = partial(
        publish_failure_model, spark, input_dir, f"{target_dir}/model"
    )
    run_concurrently(
        spark,
        [
            publish_model,
            partial(
                _load_delivery_tables, spark, delivery_dir or input_dir, target_dir
            ),
        ],
    )
    return model_drift(spark, f"{target_dir}/model", f"{target_dir}/tables", target_dir)


def _load_delivery_tables(
    spark: SparkSession, delivery_dir: str, output_dir: str
) -> Tables:
    store = TableStore(spark, f"{output_dir}/tables")
    load_delivery(partial(read_keyed, spark, delivery_dir), store)
    return Tables.published(store)
