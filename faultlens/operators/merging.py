"""Incremental merges into stored tables, avoiding a full reload."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.functions.dates import ntz_literal
from faultlens.functions.shaping import sum_columns
from faultlens.operators.joins import prefilter, sparse_lookup
from faultlens.operators.kpi import fail_rate_pct
from faultlens.operators.loading import delivery_sort_key
from faultlens.operators.sets import union_by_name
from faultlens.schema import BUILT_UNIT, LOAD_TIME_COLUMN

# Natural key used to deduplicate delivered test runs against stored ones.
RUN_NATURAL_KEY = ["unit_serial", "station_id", "test_type", "start_ts"]


def upsert_units(
    existing: DataFrame, changes: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Upsert the parsed lines in ``changes`` into the unit table and add each unit's ``outcome``.

    The last line per serial overwrites all values, including with nulls. Existing units keep their
    load time and are never deleted. A full outer join would always shuffle the existing table;
    merging in two parts shuffles little more than the units referenced in ``changes``.
    """
    key = BUILT_UNIT.key
    values = F.struct(*(name for name in BUILT_UNIT.field_names if name != key))
    latest = changes.groupBy(key).agg(
        F.max_by(values, delivery_sort_key()).alias("new")
    )
    previous = prefilter(existing, changes, [key]).select(
        key, LOAD_TIME_COLUMN, values.alias("old")
    )
    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(new != old, "updated")
        .otherwise("unchanged")
    )
    upserted = latest.join(previous, key, "left").select(
        key,
        "new.*",
        F.coalesce(LOAD_TIME_COLUMN, ntz_literal(loaded_at)).alias(LOAD_TIME_COLUMN),
        outcome.alias("outcome"),
    )
    unmatched = sparse_lookup(existing, latest.select(key), key, how="left_anti")
    return upserted.unionByName(unmatched.withColumn("outcome", F.lit("unchanged")))


def unseen_runs(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the first parsed line of each run in ``candidates`` that is not in ``existing``.

    Only existing runs within the delivery's time range are read. Both sides are deduplicated
    before the join to avoid skew from a heavily duplicated run.
    """
    non_key_cols = [name for name in candidates.columns if name not in RUN_NATURAL_KEY]
    deduplicated = (
        candidates.groupBy(*RUN_NATURAL_KEY)
        .agg(F.min_by(F.struct(*non_key_cols), delivery_sort_key()).alias("line"))
        .select(*RUN_NATURAL_KEY, "line.*")
    )
    min_ts, max_ts = (
        candidates.agg(agg_fn("start_ts")).scalar() for agg_fn in (F.min, F.max)
    )
    overlapping = existing.filter(F.col("start_ts").between(min_ts, max_ts)).select(
        *RUN_NATURAL_KEY
    )
    existing_keys = prefilter(overlapping, candidates, RUN_NATURAL_KEY).distinct()
    return deduplicated.join(existing_keys, RUN_NATURAL_KEY, "left_anti")


def merge_weekly_counts(existing: DataFrame, increment: DataFrame) -> DataFrame:
    """Add incremental counts to a weekly failure-rate table and record each week's ``outcome``."""
    before = F.col("runs_before")
    after = F.col("test_runs")
    outcome = (
        F.when(before == 0, "inserted")
        .when(after > before, "updated")
        .otherwise("unchanged")
    )
    return (
        union_by_name([existing.withColumn("runs_before", after), increment])
        .groupBy("build_week_start")
        .agg(*sum_columns("test_runs", "fails", "runs_before"))
        .select("build_week_start", after, "fails", fail_rate_pct(), before)
        .withColumn("outcome", outcome)
    )
