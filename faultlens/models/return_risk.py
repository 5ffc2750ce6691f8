"""Predict field returns from each unit's build, lab and burn-in history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.domain import (
    HIGH_RIPPLE,
    HIGH_TEMP,
    SUSPECT_BUILD,
    SUSPECT_LOT,
    TRAINING_CUTOFF,
    failed,
)
from faultlens.models.logistic import Features, fit_logistic, with_probability
from faultlens.operators.enrich import with_flags, with_master_data
from faultlens.operators.lifetime import with_first_failure
from faultlens.session import materialize
from faultlens.sources.tables import Tables

BUILD_FACTORS = (SUSPECT_LOT, SUSPECT_BUILD)
STRESS_FACTORS = (HIGH_TEMP, HIGH_RIPPLE)
SHARE_FEATURES = ("high_temp_share", "high_ripple_share", "failed_share")
FLAGS = (
    *(factor.flag for factor in (*BUILD_FACTORS, *STRESS_FACTORS)),
    "ever_failed",
    "burnin_high_temp",
    "burnin_high_ripple",
)
# Scale for all features except the risk factor count. Scaling them down strengthens their ridge
# penalty, so the model favours the known risk factors unless the data supports otherwise.
DETAIL_SCALE = 0.25


def build_unit_features(tables: Tables, horizon_days: int) -> DataFrame:
    """Return one feature row per built unit, labelled by whether it ``returned`` in the horizon.

    Returns data is used only for the label.
    """
    lab_features = tables.test_run.groupBy("unit_serial").agg(
        *(F.max(f.holds().cast("int")).alias(f.flag) for f in STRESS_FACTORS),
        *(
            F.avg(f.holds().cast("int")).alias(f"{f.flag}_share")
            for f in STRESS_FACTORS
        ),
        F.max(failed().cast("int")).alias("ever_failed"),
        F.avg(failed().cast("int")).alias("failed_share"),
    )
    burnin_features = tables.burnin_telemetry.groupBy("unit_serial").agg(
        *(
            F.max(f.holds().cast("int")).alias(f"burnin_{f.flag}")
            for f in STRESS_FACTORS
        )
    )
    attributes = [factor.column for factor in BUILD_FACTORS]
    units = with_master_data(
        with_first_failure(tables, until=date.max), tables, attributes, "left"
    )
    returned = F.when(
        F.datediff("failed_on", "build_date") <= horizon_days, 1
    ).otherwise(0)
    labelled_units = with_flags(units, BUILD_FACTORS).select(
        "unit_serial",
        "build_date",
        returned.alias("returned"),
        *(f.flag for f in BUILD_FACTORS),
    )
    return (
        labelled_units.join(lab_features, "unit_serial", "left")
        .join(burnin_features, "unit_serial", "left")
        .fillna(0)
    )


def predict_return_risk(
    tables: Tables, horizon_days: int = 180, train_before: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each unit's probability of being returned as faulty within the horizon.

    The train/test split is by build date, so the model is evaluated as it is used: on units newer
    than its training data. ``risk`` is null unless the training set contains both classes.
    """
    split = F.when(F.col("build_date") < train_before, "train").otherwise("test")
    units = materialize(build_unit_features(tables, horizon_days))
    risk_factor_count = sum(
        F.col(factor.flag) for factor in (SUSPECT_LOT, *STRESS_FACTORS)
    )
    features = Features(
        continuous={name: F.col(name) * DETAIL_SCALE for name in SHARE_FEATURES},
        discrete={name: F.col(name) * DETAIL_SCALE for name in FLAGS}
        | {"risk_signs": risk_factor_count},
    )
    model = fit_logistic(
        units.filter(split == "train"), F.col("returned") == 1, features
    )
    scored = with_probability(units, model, "risk")
    return scored.select("unit_serial", "returned", split.alias("split"), "risk")
