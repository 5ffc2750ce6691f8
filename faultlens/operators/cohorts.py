"""Selection of units to audit or monitor, and of candidate failure modes for failed runs."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.domain import (
    DRIFT_STATION,
    HIGH_RIPPLE,
    HIGH_TEMP,
    SEED,
    SUSPECT_BUILD,
    SUSPECT_LOT,
    RiskFactor,
    failed,
)
from faultlens.functions.shaping import any_of, explode_rows
from faultlens.operators.enrich import join_run_attributes, with_unit_risks
from faultlens.operators.ordering import with_range_slices, with_rank
from faultlens.operators.sampling import sample_cohort, share_of, weighted_draws
from faultlens.sources.tables import Tables

# Amount each risk flag adds to a unit's base weight of 1 when sampling for inspection.
RISK_WEIGHTS = {SUSPECT_LOT.flag: 2.2, HIGH_TEMP.flag: 1.4, HIGH_RIPPLE.flag: 1.2}

# Each rule is (risk factor, candidate failure mode, symptom that customers usually report).
MODE_RULES = (
    (HIGH_TEMP, "THERMAL_DRIFT", "INTERMITTENT_LINK_DROP"),
    (HIGH_RIPPLE, "VOLTAGE_RIPPLE", "BOOT_FAILURE"),
    (SUSPECT_LOT, "OPTICS_DEGRADATION", "HIGH_BER_ALARM"),
    (DRIFT_STATION, "STATION_FALSE_FAIL", "NO_SYMPTOM_REPRO"),
    (SUSPECT_BUILD, "FW_REGRESSION", "CRC_ERRORS"),
)
UNEXPLAINED = ("UNKNOWN", "UNSTABLE_THROUGHPUT")

# Size of the random sample used as the watch list when both cohorts are empty.
FALLBACK_SHARE = 0.02
FALLBACK_MIN_UNITS = 50


def sample_by_risk(
    tables: Tables, draws_per_unit: float = 0.055, seed: int = SEED
) -> DataFrame:
    """Sample units for inspection, with replacement, weighted by their risk flags."""
    weight = 1 + sum(
        F.col(flag).cast("int") * increment for flag, increment in RISK_WEIGHTS.items()
    )
    units = with_unit_risks(tables.built_unit, tables)
    weighted_units = units.withColumn("weight", weight.cast("decimal(3,1)"))
    return weighted_draws(weighted_units, "unit_serial", "weight", draws_per_unit, seed)


def watch_list(
    tables: Tables,
    hot_share: float = 0.05,
    vendor_share: float = 0.03,
    seed: int = SEED,
) -> DataFrame:
    """Select units to monitor in burn-in from the high-temperature and suspect-vendor cohorts.

    Burn-in capacity is limited, so each cohort is capped at a share of all units, taken in serial
    order. Falls back to a random sample if both cohorts are empty.
    """
    units = tables.built_unit
    n_units = units.count()
    cohorts = {
        "in_hot": (HIGH_TEMP, hot_share),
        "in_vendor": (SUSPECT_LOT, vendor_share),
    }
    memberships = explode_rows(
        {
            "cohort": F.lit(name),
            "qualifies": F.col(factor.flag),
            "places": F.lit(math.floor(share_of(n_units, share))),
        }
        for name, (factor, share) in cohorts.items()
    )
    candidates = (
        with_unit_risks(units, tables)
        .select("unit_serial", memberships)
        .filter(F.col("qualifies") & (F.col("places") > 0))
    )
    sliced = with_range_slices(candidates, ["unit_serial"], "slice")
    if sliced.isEmpty():
        share = max(
            share_of(1, FALLBACK_SHARE), Fraction(FALLBACK_MIN_UNITS, max(n_units, 1))
        )
        sample = sample_cohort(units.select("unit_serial"), "unit_serial", share, seed)
        return sample.withColumns({name: F.lit(False) for name in cohorts})
    return (
        with_rank(sliced, "place", ["unit_serial"], ["slice"], group_by=["cohort"])
        .filter(F.col("place") <= F.col("places"))
        .groupBy("unit_serial")
        .agg(*(F.bool_or(F.col("cohort") == name).alias(name) for name in cohorts))
    )


def candidate_modes(
    tables: Tables, rules: Sequence[tuple[RiskFactor, str, str]] = MODE_RULES
) -> DataFrame:
    """Return one row per failed run and matching rule, or an ``UNEXPLAINED`` row if none match.

    A rule does not match if the reading or parent row it needs is missing.
    """

    def make_candidate(condition: Column, mode: str, symptom: str) -> dict[str, Column]:
        return {
            "met": condition,
            "candidate_mode": F.lit(mode),
            "usual_symptom": F.lit(symptom),
        }

    factors = [factor for factor, _, _ in rules]
    tables = tables.in_buckets()
    failure_tables = tables.replacing(test_run=tables.test_run.filter(failed()))
    candidates = [
        make_candidate(factor.holds(), mode, symptom) for factor, mode, symptom in rules
    ]
    candidates.append(
        make_candidate(~any_of(factor.holds() for factor in factors), *UNEXPLAINED)
    )
    runs = join_run_attributes(
        failure_tables, [factor.column for factor in factors], how="left"
    )
    return (
        runs.select("test_run_id", explode_rows(candidates)).filter("met").drop("met")
    )
