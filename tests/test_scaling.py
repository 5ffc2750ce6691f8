"""Tests for the query plan and partitioning properties required to run at scale."""

import itertools
import re

import pytest
from pyspark.sql import functions as F

from faultlens import cli
from faultlens.jobs import incremental, refresh
from faultlens.operators import enrich, joins, ordering
from faultlens.operators import root_cause as root_cause_operators
from faultlens.plans import kpi, root_cause
from faultlens.schema import TEST_RUN
from faultlens.session import materialize, create_small_df
from tests.factories import run, station, unit, write_delivery
from tests.support import (
    NO_COALESCE,
    check_selected_queries,
    final_plan,
    collect_rows,
    settings,
    get_shuffle_metrics,
    collect_sorted_rows,
)


@pytest.fixture
def skewed_facts(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 20_000)
    return spark.range(90_000).withColumn("key", key)


def test_skewed_join_key_is_distributed_evenly(spark, skewed_facts, without_broadcast):
    lookup_df = spark.range(20_000).toDF("key")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.lookup(skewed_facts, lookup_df, "key", spread_by="id")
        sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 90_000
    assert max(sizes) < 1.2 * 90_000 / 8


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed_facts, how, without_broadcast):
    lookup_df = spark.range(0, 20_000, 2).selectExpr("id AS key", "-id AS value")
    salted_df = joins.lookup(skewed_facts, lookup_df, "key", "id", how)
    assert sorted(collect_rows(salted_df)) == sorted(
        collect_rows(skewed_facts.join(lookup_df, "key", how))
    )


def test_salt_column_does_not_overwrite_input_columns(
    spark, skewed_facts, without_broadcast
):
    facts_df = skewed_facts.withColumn("_salt", F.lit("fact"))
    lookup_df = spark.range(20_000).selectExpr("id AS key", "'table' AS _SALT_")
    joined_df = joins.lookup(facts_df, lookup_df, "key", "id")
    assert joined_df.columns == ["key", "id", "_salt", "_SALT_"]
    assert collect_rows(joined_df.groupBy("_salt", "_SALT_").count()) == [
        ("fact", "table", 90_000)
    ]


def test_split_skewed_keys_scales_partitions_and_isolates_hot_keys(skewed_facts):
    regular_df, skewed_df = joins.split_skewed_keys(
        skewed_facts, ["key"], rows_per_task=2_000
    )
    sizes = [
        size
        for _, size in collect_rows(regular_df.groupBy(F.spark_partition_id()).count())
    ]
    assert len(sizes) >= 45 and max(sizes) < 2_000
    assert sum(sizes) + skewed_df.count() == 90_000
    assert regular_df.join(skewed_df, "key", "left_semi").isEmpty()


def test_flag_matched_keys_does_not_shuffle_fact_table(spark, skewed_facts):
    keys_df = spark.range(2, 3_000_000).toDF("key")
    unmatched_df = joins.flag_matched_keys(
        skewed_facts, keys_df, "key", "id", "known"
    ).filter("NOT known")
    assert "Exchange hashpartitioning" not in final_plan(unmatched_df)
    assert unmatched_df.count() == skewed_facts.filter("key < 2").count()


def test_fits_broadcast_respects_size_threshold(spark):
    assert joins.fits_broadcast(spark.range(1_000))
    assert not joins.fits_broadcast(spark.range(10**9))


def test_master_data_over_size_limit_uses_shuffle_join(
    spark, sample_dir, without_broadcast, monkeypatch
):
    broadcast_rows = collect_rows(root_cause.driver_lift(spark, sample_dir))
    monkeypatch.setattr(enrich, "MASTER_DATA_BYTES", 0)
    shuffled_df = root_cause.driver_lift(spark, sample_dir)
    assert "Broadcast" not in final_plan(shuffled_df)
    assert collect_rows(shuffled_df) == broadcast_rows


def test_prefix_sums_match_sequential_running_totals(spark):
    values = [
        -1e300,
        -2.5,
        -2.5,
        -5e-324,
        0.0,
        5e-324,
        1e-12,
        1.0,
        1.0001,
        1.0001,
        3.0,
        1.7e308,
    ]
    rows = [
        (group, value, amount)
        for group in ("a", None)
        for amount, value in enumerate(values)
    ]
    df = create_small_df(spark, rows, "group string, value double, amount int")
    with settings(spark, NO_COALESCE):
        sliced_df = ordering.with_range_slices(df, ["value"], "slice")
    amounts = {"amount": F.col("amount")}
    result = ordering.with_prefix_sums(
        sliced_df, amounts, ["value"], ["slice"], ["group"]
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        assert row.amount_before == sum(
            n for n, value in enumerate(values) if value < row.value
        )
        assert row.amount_overall == 66


@pytest.mark.parametrize("kind", ["files", "archive"])
def test_delivery_row_numbering_does_not_shuffle_raw_text(
    spark, sample_dir, tmp_path, kind
):
    input_dir = (
        sample_dir
        if kind == "archive"
        else write_delivery(tmp_path, test_run=[run()] * 500)
    )
    plan = final_plan(refresh.read_keyed(spark, input_dir, TEST_RUN))
    assert "Exchange hashpartitioning" not in plan
    assert "line_text" not in plan.split("BroadcastExchange", 1)[1]


def test_range_slices_rank_text_in_code_point_order(spark):
    words = [
        "".join(letters)
        for letters in itertools.product("bA\uff35\U0001d518", repeat=4)
    ]
    with settings(spark, NO_COALESCE):
        df = create_small_df(spark, zip(words), "word string")
        sliced_df = ordering.with_range_slices(df, ["word"], "slice")
    assert sliced_df.select("slice").distinct().count() == 8
    ranked_df = ordering.with_rank(sliced_df, "rank", ["word"], ["slice"]).select(
        "rank", "word"
    )
    assert collect_sorted_rows(ranked_df) == list(enumerate(sorted(words), start=1))


@pytest.mark.parametrize(
    "report",
    [
        root_cause.driver_lift,
        root_cause.driver_lift_by_mode,
        root_cause.driver_lift_adjusted,
        kpi.failure_rate_cube,
    ],
    ids=lambda report: report.__name__,
)
def test_runs_are_scanned_once_and_aggregated_before_unit_join(
    spark, sample_dir, report, without_broadcast
):
    plan = final_plan(report(spark, sample_dir))
    assert len(re.findall(r"FileScan parquet \[[^\]]*(?:temp_c|pass_fail)", plan)) == 1
    assert "HashAggregate(keys=[unit_serial" in plan
    assert "BroadcastHashJoin [unit_serial" not in plan


def test_commonality_shuffles_runs_once_and_salts_skewed_unit(
    tables_of, without_broadcast, monkeypatch
):
    def record_shuffles_and_materialize(df):
        shuffles.extend(get_shuffle_metrics(df))
        return materialize(df)

    units = [unit(f"U{n}", operator_id=f"E{n % 5}") for n in range(100)]
    runs = [run(unit_serial=f"U{n // 20}", station_id=n % 20) for n in range(2_000)]
    runs += [run() for _ in range(1_000)]
    tables = tables_of(
        built_unit=units, station=list(map(station, range(20))), test_run=runs
    )
    shuffles = []
    monkeypatch.setattr(
        root_cause_operators, "materialize", record_shuffles_and_materialize
    )
    root_cause_operators.failure_commonality(tables)
    (runs_shuffle,) = (
        shuffle for shuffle in shuffles if "station_id" in shuffle.columns
    )
    assert runs_shuffle.rows == len(runs) and "salt" in runs_shuffle.partitioning
    assert len(shuffles) == 3


def test_small_upsert_does_not_shuffle_stored_units(spark, sample_dir):
    plan = final_plan(incremental.upsert_units(spark, sample_dir))
    assert re.search(r"BroadcastHashJoin .* LeftAnti", plan)
    assert re.search(r"BroadcastHashJoin .* LeftSemi", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(kpi.failure_pareto(spark, sample_dir))
    assert "EqualTo(pass_fail,0)" in plan
    assert "ReadSchema: struct<pass_fail:int,failure_code:string>" in plan


@pytest.fixture(scope="module")
def plans(request, spark, awkward_dir):
    def get_physical_plan(query):
        return query(spark, awkward_dir)._jdf.queryExecution().executedPlan().toString()

    return check_selected_queries(request, get_physical_plan)


@pytest.mark.parametrize("query", cli.REPORTS.values())
def test_report_plans_have_no_cross_joins_or_row_wise_python_udfs(plans, query):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", plans[query].result()
    )
