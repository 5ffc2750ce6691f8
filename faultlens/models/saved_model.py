"""Persist the failure model as a small table, so later jobs can score without the training data.

The table has one row per *term*: the intercept, each reading and flag, and each test type seen in
training. Flag rows store their conditions, so a model keeps scoring with its training thresholds
even if the library's change. Each input row also stores its training mean and standard deviation.
If the training data lacks either class, no model is fitted and every coefficient is null.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.domain import BER_FLOOR, RISK_FACTORS, RiskFactor
from faultlens.functions.shaping import any_of
from faultlens.models import failure_model
from faultlens.models.drift import (
    UNSEEN_TYPE_FEATURE,
    Moments,
    compute_feature_drift,
    input_moments,
)
from faultlens.models.encoding import Category
from faultlens.models.factors import COLUMN_PARSERS, serialize_factor, parse_factor
from faultlens.models.logistic import Features, LogisticModel
from faultlens.operators.enrich import join_run_attributes
from faultlens.schema import LOAD_TIME_COLUMN, TEST_RUN
from faultlens.session import materialize, run_concurrently, create_small_df
from faultlens.sources.store import TableStore
from faultlens.sources.tables import Tables

MODEL_TABLE = "failure_model"
TERM_SCHEMA = (
    "term_no int, feature string, definition string, test_type string, coef double, "
    "training_mean double, training_sd double"
)
INTERCEPT = "intercept"
FLAG_NAME = re.compile(rf"(?!{failure_model.TEST_TYPE_PREFIX})[a-z][a-z0-9_]*")
# Reserved names: a flag must not collide with a term, a stored column or an intermediate column.
TAKEN_NAMES = {
    *(INTERCEPT, UNSEEN_TYPE_FEATURE, *failure_model.READINGS),
    *(LOAD_TIME_COLUMN, *TEST_RUN.field_names, *COLUMN_PARSERS),
    *("y_fail", "place", "proba", "predicted"),
}


@dataclass(frozen=True)
class SavedModel:
    """A failure model and its inputs. ``fit`` is None if the training data lacked either class."""

    factors: Sequence[RiskFactor]
    inputs: Features
    fit: LogisticModel | None
    training: Mapping[str, Moments]

    @classmethod
    def train(
        cls, tables: Tables, factors: Sequence[RiskFactor] = RISK_FACTORS
    ) -> "SavedModel":
        """Fit on all usable runs, failing fast if any factor cannot be saved."""
        _validate_factors(factors)
        features = _materialize_features(tables, factors)
        inputs = failure_model.build_feature_spec(
            failure_model.fit_test_type_category(features), factors
        )
        steps = failure_model.fit_failure_model, input_moments
        actions = [partial(step, features, inputs) for step in steps]
        model, moments = run_concurrently(features.sparkSession, actions)
        return cls(
            factors, inputs, model, {name: moments[name] for name in inputs.names}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SavedModel":
        """Load the latest model in ``folder``, raising if the reading definitions have changed."""
        store = TableStore(spark, folder)
        if MODEL_TABLE not in store:
            raise FileNotFoundError(f"no failure model is published in {folder}")
        terms_df = spark.read.schema(TERM_SCHEMA).parquet(*store.paths(MODEL_TABLE))
        intercept, *terms = sorted(terms_df.collect())
        definitions = {t.feature: t.definition for t in terms if t.definition}
        reading_definitions = _get_reading_definitions()
        if not reading_definitions.items() <= definitions.items():
            raise ValueError(f"the model in {folder} was fitted on other features")
        factors = [
            parse_factor(*term)
            for term in definitions.items()
            if term[0] not in reading_definitions
        ]
        test_types = [term.test_type for term in terms if term.test_type is not None]
        category = Category("test_type", test_types, failure_model.TEST_TYPE_PREFIX)
        inputs = failure_model.build_feature_spec(category, factors)
        weights = {term.feature: term.coef for term in terms}
        model = (
            None
            if intercept.coef is None
            else LogisticModel(inputs, weights, intercept.coef)
        )
        training_moments = {
            term.feature: Moments(term.training_mean, term.training_sd)
            for term in terms
        }
        return cls(factors, inputs, model, training_moments)

    def save(self, spark: SparkSession, folder: str) -> DataFrame:
        """Publish the model atomically, replacing any previous version, and return its terms."""
        weights = (
            {INTERCEPT: self.fit.intercept, **self.fit.coefficients} if self.fit else {}
        )
        definitions = _get_reading_definitions() | {
            factor.flag: serialize_factor(factor) for factor in self.factors
        }
        test_types = dict(zip(self.inputs.category.names, self.inputs.category.values))
        moments = {INTERCEPT: Moments(None, None), **self.training}
        terms = [
            (
                term_no,
                name,
                definitions.get(name),
                test_types.get(name),
                weights.get(name),
                *moments[name],
            )
            for term_no, name in enumerate([INTERCEPT, *self.inputs.names])
        ]
        store = TableStore(spark, folder)
        terms_df = store.replace(
            MODEL_TABLE, create_small_df(spark, terms, TERM_SCHEMA).coalesce(1)
        )
        store.commit()
        return terms_df

    def score(self, tables: Tables) -> DataFrame:
        """Return ``outcome``, ``proba`` and ``predicted`` for runs with a unit, lot and station.

        The outcome is 'incomplete' if a reading is missing, otherwise 'no_model' if no model was
        fitted. Only 'scored' runs have a probability. An unseen test type (``unseen_type``) is
        encoded as all zeros. A score depends on neither the run's label nor any other run. If a
        factor uses a line card attribute, runs must also have a matching line card.
        """
        runs = join_run_attributes(
            tables, failure_model.get_context_columns(self.factors)
        )
        runs = failure_model.with_derived_inputs(runs, self.factors)
        scored = self.inputs.category.with_place(
            failure_model.score_runs(self.fit, runs), "place"
        )
        is_incomplete = any_of(map(F.isnull, failure_model.READINGS))
        outcome = F.when(is_incomplete, "incomplete").otherwise(
            "scored" if self.fit else "no_model"
        )
        return scored.select(
            "test_run_id",
            "unit_serial",
            "test_type",
            outcome.alias("outcome"),
            F.isnull("place").alias(UNSEEN_TYPE_FEATURE),
            "proba",
            "predicted",
        )

    def drift(self, tables: Tables) -> DataFrame:
        """Compute feature drift on usable runs, with a row for the share of unseen test types."""
        features = _materialize_features(tables, self.factors)
        weights = (
            {**self.fit.coefficients, UNSEEN_TYPE_FEATURE: 0.0} if self.fit else {}
        )
        training_moments = {**self.training, UNSEEN_TYPE_FEATURE: Moments(0.0, 0.0)}
        current_moments = input_moments(features, self.inputs)
        return compute_feature_drift(
            features.sparkSession, weights, training_moments, current_moments
        )


def _materialize_features(tables: Tables, factors: Sequence[RiskFactor]) -> DataFrame:
    base = failure_model.build_model_base(tables, factors)
    return materialize(failure_model.build_model_features(base, factors))


def _validate_factors(factors: Sequence[RiskFactor]) -> None:
    used_names = set(TAKEN_NAMES)
    for factor in factors:
        if factor.flag in used_names or not FLAG_NAME.fullmatch(factor.flag):
            raise ValueError(f"a flag cannot be called {factor.flag!r}")
        serialize_factor(factor)
        used_names.add(factor.flag)


def _get_reading_definitions() -> dict[str, str]:
    """Return each reading's definition. Changing a definition invalidates its saved coefficient."""
    raw_definitions = {name: name for name in failure_model.RAW_READINGS}
    return raw_definitions | {"log10_ber": f"log10(max(ber, {BER_FLOOR}))"}
