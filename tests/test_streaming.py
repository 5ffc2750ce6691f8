"""Streams must end with the batch result, however the rows arrive and wherever a run stops."""

import os
from datetime import datetime
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faultlens.jobs import refresh
from faultlens.session import create_small_df
from faultlens.sources.store import TableStore
from faultlens.streaming import lab, runner, telemetry
from tests import awkward
from tests.factories import (
    add_file,
    after_start,
    failed_run,
    reading,
    run,
    write_delivery,
)
from tests.support import collect_rows, get_shuffle_metrics, collect_sorted_rows

STREAMED_TABLES = ("test_run", "burnin_telemetry")
STORE_JOBS = [
    lab.station_failure_rate,
    lab.monthly_scorecard,
    lab.unit_status,
    telemetry.ingest_telemetry,
    telemetry.burnin_sessions,
]
JOBS = [*STORE_JOBS, telemetry.failure_context]
STATEFUL_JOBS = [
    job for job in JOBS if job not in (lab.monthly_scorecard, lab.unit_status)
]


def write_incremental_batches(folder, parts):
    """Write the awkward plant, its events in random order, and pause after each part."""
    plant = awkward.generate_plant_data(seed=2)
    for name, rows in plant.items():
        if name in STREAMED_TABLES:
            Random(0).shuffle(rows)
        else:
            add_file(folder, name, rows)
    for part in range(parts):
        for name in STREAMED_TABLES:
            add_file(folder, name, plant[name][part::parts])
        yield part


@pytest.fixture
def streams(monkeypatch) -> list[StreamingQuery]:
    """The streams that a test has run to their end."""
    ended, stop = [], StreamingQuery.stop

    def note_and_stop(query):
        ended.append(query)
        stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", note_and_stop)
    return ended


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_job_may_start_before_any_file_has_arrived(spark, job, tmp_path):
    list(write_incremental_batches(tmp_path, parts=0))
    for name in STREAMED_TABLES:
        (tmp_path / f"{name}.parquet").mkdir()
    assert job(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("job", STATEFUL_JOBS, ids=lambda job: job.__name__)
def test_only_rows_beyond_a_given_lateness_are_ignored(spark, job, tmp_path):
    def arrive(folder, *days):
        add_file(folder, "built_unit", [])
        add_file(
            folder,
            "test_run",
            [failed_run(start_ts=after_start(days=day)) for day in days],
        )
        readings = [reading(ts=after_start(days=day), temp_c=80.0) for day in days]
        add_file(folder, "burnin_telemetry", readings)

    def result_after(*days):
        arrive(tmp_path, *days)
        return job(
            spark, str(tmp_path), str(tmp_path / "out"), lateness="10 days"
        ).count()

    rows_per_day = result_after(0, 30) / 2
    assert rows_per_day >= 1
    assert result_after(5, 25) == 3 * rows_per_day


def test_a_lateness_frees_the_state_on_both_sides_of_the_join(spark, tmp_path):
    days = (0, 1, 2, 30)
    add_file(
        tmp_path,
        "test_run",
        [failed_run(start_ts=after_start(days=day)) for day in days],
    )
    add_file(
        tmp_path,
        "burnin_telemetry",
        [reading(ts=after_start(days=d), temp_c=80.0) for d in days],
    )
    telemetry.failure_context(
        spark, str(tmp_path), str(tmp_path / "out"), lateness="10 days"
    )

    def rows_in_state(side):
        reader = spark.read.format("statestore").option("joinSide", side)
        return reader.load(f"{tmp_path}/out/_checkpoints/failure_context").count()

    assert (rows_in_state("left"), rows_in_state("right")) == (2, 1)


def test_a_file_with_an_old_change_time_is_still_read(spark, tmp_path):
    out = str(tmp_path / "out")
    add_file(tmp_path, "test_run", [run()])
    lab.unit_status(spark, str(tmp_path), out)
    os.utime(add_file(tmp_path, "test_run", [run()]), (0, 0))
    assert lab.unit_status(spark, str(tmp_path), out).first().test_runs == 2


def test_a_late_reading_bridges_two_sessions(spark, tmp_path):
    def sessions_after(*seconds):
        add_file(
            tmp_path,
            "burnin_telemetry",
            [reading(ts=after_start(seconds=s)) for s in seconds],
        )
        sessions = telemetry.burnin_sessions(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return collect_sorted_rows(sessions.select("first_ts", "readings"))

    assert sessions_after(0, 1_800, 3_601) == [
        (after_start(), 2),
        (after_start(seconds=3_601), 1),
    ]
    assert sessions_after(2_000) == [(after_start(), 4)]


def test_sessions_chain_slots_without_bounds_and_read_no_unused_column(
    spark, streams, tmp_path
):
    add_file(
        tmp_path,
        "burnin_telemetry",
        [reading(ts=after_start(minutes=m)) for m in range(100)],
    )
    (chaining,) = get_shuffle_metrics(telemetry.burnin_sessions(spark, str(tmp_path)))
    assert "slot" not in chaining.columns

    node = streams[-1]._jsq.streamingQuery().lastExecution().executedPlan()
    shuffled = []
    while node.children().nonEmpty():
        if node.nodeName() == "Exchange":
            shuffled.append(node.schema().catalogString())
        node = node.children().head()
    assert len(shuffled) == 2
    assert "vcore_v" not in node.schema().fieldNames()


def test_sessions_of_repeated_readings_odd_times_and_missing_values(spark, tmp_path):
    def sessions_after(*readings):
        add_file(tmp_path, "burnin_telemetry", list(readings))
        return collect_sorted_rows(
            telemetry.burnin_sessions(spark, str(tmp_path), str(tmp_path / "out"))
        )

    early = after_start(microseconds=1)
    late = after_start(seconds=1_799, microseconds=999_999)
    before_1970 = datetime(1969, 12, 31, 23, 59, 58, 250_000)
    last = datetime(9999, 12, 30, 23)
    skipped_by_summer_time = datetime(2025, 3, 9, 2, 30)
    again = reading(ts=early)
    blank = dict.fromkeys(["temp_c", "ripple_mv", "ber_snapshot"])
    expected = [
        (None, after_start(), after_start(), 1, 60.0, 20.0, 1e-11),
        ("U1", before_1970, before_1970, 1, None, None, None),
        ("U1", early, late, 2, 65.0, 20.0, 1e-11),
        ("U1", skipped_by_summer_time, skipped_by_summer_time, 1, None, None, None),
        ("U1", last, last, 1, None, None, None),
    ]
    odd = [
        reading(ts=ts, **blank)
        for ts in (None, before_1970, skipped_by_summer_time, last)
    ]
    first = [
        again,
        again,
        reading(ts=late, temp_c=70.0),
        reading(unit_serial=None),
        *odd,
    ]
    assert sessions_after(*first) == expected
    assert sessions_after(again | {"ripple_mv": 99.0}, *odd) == expected


def test_a_lateness_frees_the_state_of_old_slots(spark, streams, tmp_path):
    days = (0, 1, 2, 30)
    add_file(
        tmp_path,
        "burnin_telemetry",
        [reading(ts=after_start(days=day)) for day in days],
    )
    assert (
        telemetry.burnin_sessions(spark, str(tmp_path), lateness="10 days").count() == 4
    )
    steps = streams[-1].lastProgress.stateOperators
    assert [step.numRowsRemoved for step in steps] == [3, 3]


def test_a_late_pass_closes_only_the_failures_before_it(spark, tmp_path):
    def status_after(*runs):
        add_file(tmp_path, "test_run", list(runs))
        status = lab.unit_status(spark, str(tmp_path), str(tmp_path / "out"))
        return collect_rows(status.select("test_runs", "last_pass_fail", "open_fails"))

    assert status_after(
        *(failed_run(start_ts=after_start(hours=h)) for h in (1, 3, 4))
    ) == [(3, 0, 3)]
    assert status_after(run(start_ts=after_start(hours=2))) == [(4, 0, 2)]


def test_small_changes_are_merged_without_rewriting_the_large_base(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    table = runner.KeyedTable(store, "table", ["id"])
    table.upsert(spark.range(50_000).withColumn("batch", F.lit(-1)))
    (base,) = store.paths("table")
    for batch in range(20):
        store.commit()
        table.upsert(create_small_df(spark, [(batch % 3, batch)], "id long, batch int"))
    assert (
        store.paths("table")[0] == base
        and len(store.paths("table")) <= runner.FOLDERS_PER_MERGE
    )
    assert collect_sorted_rows(table.read(spark.range(4))) == [
        (0, 18),
        (1, 19),
        (2, 17),
        (3, -1),
    ]
    assert table.read().count() == 50_000


def test_a_batch_of_one_run_writes_one_failure_and_one_status(spark, tmp_path):
    out = tmp_path / "out"
    add_file(
        tmp_path, "test_run", [failed_run(unit_serial=f"U{n % 50}") for n in range(200)]
    )
    lab.unit_status(spark, str(tmp_path), str(out))
    before = set(out.rglob("*.parquet"))
    add_file(tmp_path, "test_run", [failed_run()])
    status = lab.unit_status(spark, str(tmp_path), str(out))
    assert status.filter("unit_serial = 'U1'").first().open_fails == 5
    assert (
        sum(
            pq.read_metadata(new).num_rows
            for new in set(out.rglob("*.parquet")) - before
        )
        == 2
    )


def test_the_status_of_repeated_runs_and_of_runs_with_missing_values(spark, tmp_path):
    def status_after(*runs):
        add_file(tmp_path, "test_run", list(runs))
        status = lab.unit_status(spark, str(tmp_path), str(tmp_path / "out"))
        return collect_sorted_rows(
            status.select("unit_serial", "test_runs", "open_fails")
        )

    twice = failed_run(unit_serial="twice")
    assert status_after(
        twice,
        twice,
        failed_run(unit_serial=None),
        failed_run(unit_serial="no type", test_type=None),
        failed_run(unit_serial="no start") | {"start_ts": None},
        run(unit_serial="no start"),
        failed_run(unit_serial="unjudged"),
        run(unit_serial="unjudged", pass_fail=None),
    ) == [
        (None, 1, 0),
        ("no start", 2, 0),
        ("no type", 1, 0),
        ("twice", 2, 2),
        ("unjudged", 2, 1),
    ]
    assert status_after(
        twice,
        failed_run(unit_serial=None),
        run(unit_serial="unjudged"),
        run(unit_serial="unjudged", pass_fail=None),
    ) == [
        (None, 1, 0),
        ("no start", 2, 0),
        ("no type", 1, 0),
        ("twice", 3, 3),
        ("unjudged", 4, 0),
    ]


def test_merging_the_log_drops_closed_failures_and_keeps_all_others(
    spark, tmp_path, monkeypatch
):
    def open_fails_after(*runs):
        add_file(tmp_path, "test_run", list(runs))
        status = lab.unit_status(spark, str(tmp_path), str(tmp_path / "out"))
        return collect_sorted_rows(status.select("unit_serial", "open_fails"))

    monkeypatch.setattr(runner, "FOLDERS_PER_MERGE", 2)
    open_fails_after(failed_run(unit_serial="U1"), failed_run(unit_serial="U2"))
    open_fails_after(
        run(unit_serial="U1"), *(failed_run(unit_serial="U3") for _ in range(50))
    )
    log = TableStore(spark, str(tmp_path / "out")).read(lab.FAILURE_LOG)
    assert collect_sorted_rows(log.groupBy("unit_serial").count()) == [
        ("U2", 1),
        ("U3", 50),
    ]
    assert open_fails_after(failed_run(unit_serial="U2")) == [
        ("U1", 0),
        ("U2", 2),
        ("U3", 50),
    ]


@pytest.fixture(scope="module")
def loaded_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("loaded")
    refresh.full_refresh(
        spark, write_delivery(folder / "in", test_run=[run()]), str(folder)
    )
    return str(folder)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_source_that_cannot_be_streamed_is_an_error(spark, job, loaded_dir, tmp_path):
    with pytest.raises(ValueError, match="loaded table"):
        job(spark, loaded_dir)
    list(write_incremental_batches(tmp_path, parts=0))
    with pytest.raises(FileNotFoundError):
        job(spark, str(tmp_path))


def test_running_a_stream_leaves_the_session_settings_alone(spark, empty_dir):
    lab.station_failure_rate(spark, empty_dir)
    assert all(spark.conf.get(key, None) is None for key in runner.STATE_DEFAULTS)
