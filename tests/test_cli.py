import pytest

from faultlens import cli
from faultlens.jobs.on_request import export_reports
from tests.factories import export, failed_run, run, unit, write_delivery, write_tables
from tests.support import check_selected_queries, read_csv_rows

pytestmark = pytest.mark.usefixtures("shared_session")


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return check_selected_queries(
        request, lambda query: query(spark, empty_dir).collect()
    )


def test_report_is_printed_and_written(spark, sample_dir, tmp_path, capsys):
    assert (
        cli.main(["driver_lift", "--input", sample_dir, "--output", str(tmp_path)]) == 0
    )
    assert "HIGH_TEMP" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/driver_lift.parquet").count() == 4


def test_options_are_passed_to_job(sample_dir, tmp_path):
    path_args = ["--input", sample_dir, "--output", str(tmp_path)]
    assert cli.main(["export_table", *path_args, "--table", "station"]) == 0
    assert "station_name" in read_csv_rows(tmp_path / "station.csv")[0]


def test_options_are_passed_to_report(tmp_path, capsys):
    input_dir = write_tables(tmp_path, test_run=[run(temp_c=60.0)])
    cli.main(["temperature_risk", "--input", input_dir, "--threshold", "60"])
    assert "HIGH_TEMP" in capsys.readouterr().out


def test_export_reports_applies_per_report_options(tmp_path):
    files = [
        export("modes", "A,x,1,1,1,1,2\nB,y,1,1,1,1,3"),
        export("modes", "b,z,1,1,1,1,4", "s2"),
    ]
    runs = [failed_run(temp_c=60.0, ripple_mv=50.0, failure_code="HOT")]
    input_dir = write_tables(
        tmp_path / "in", test_run=runs, export_file=files, built_unit=[unit()]
    )
    report_args = (
        "temperature_risk threshold=60 ripple_risk mode_drilldown mode=B unit_history"
    )
    cli.main(
        [
            "export_reports",
            "--input",
            input_dir,
            "--output",
            str(tmp_path),
            *report_args.split(),
        ]
    )

    def read_exported_column(report, column):
        return [row[column] for row in read_csv_rows(tmp_path / f"{report}.csv")]

    assert read_exported_column("temperature_risk", "temp_bucket") == ["HIGH_TEMP"]
    assert read_exported_column("ripple_risk", "ripple_bucket") == ["HIGH_RIPPLE"]
    assert read_exported_column("mode_drilldown", "driver") == ["y"]
    assert read_exported_column("unit_history", "failure_codes") == ['["HOT"]']


@pytest.mark.parametrize(
    "name, options", [("yield", {}), ("ripple_risk", {"mode": "B"})]
)
def test_unknown_report_or_option_is_rejected_before_writing(
    spark, empty_dir, tmp_path, name, options
):
    report_args = [
        "overall_yield",
        name,
        *(f"{key}={value}" for key, value in options.items()),
    ]
    with pytest.raises(SystemExit):
        cli.main(
            [
                "export_reports",
                "--input",
                empty_dir,
                "--output",
                str(tmp_path),
                *report_args,
            ]
        )
    with pytest.raises(ValueError, match=name):
        export_reports(
            spark, empty_dir, str(tmp_path), {"overall_yield": {}, name: options}
        )
    assert not list(tmp_path.iterdir())


def test_invalid_option_choice_is_rejected(empty_dir):
    with pytest.raises(SystemExit):
        cli.main(["one_hot", "--input", empty_dir, "--form", "dense"])


def test_rejected_delivery_returns_nonzero_exit_code(tmp_path):
    delivery = write_delivery(tmp_path / "in", test_run=[run(station_id=5)])
    assert (
        cli.main(
            ["strict_refresh", "--input", delivery, "--output", str(tmp_path / "out")]
        )
        == 1
    )
