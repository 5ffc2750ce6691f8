"""Parsing of database console exports into dashboard panels.

These files mix data rows with banners, messages, repeated headers, separators and footers. Known
noise is filtered by text matching, and the rest is dropped when it fails to parse. ``exports``
arguments are DataFrames from ``sources.console_exports.read_exports``, with one row per small file.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlens.functions.parsing import parse, split_fields
from faultlens.functions.shaping import evaluate_once
from faultlens.operators.sets import union_by_name

# Non-data text and null markers in console output.
MESSAGE_PREFIX = "Msg "
BANNER = "Changed database context"
NULL_TOKENS = ("", "NULL")
PADDING = " \t\r"

# Schema of each report type, in field order.
PARETO_FIELDS = {"failure_code": "string", "fail_count": "bigint"}
WEEKLY_FIELDS = {
    "build_week_start": "fractional_timestamp",
    "test_runs": "bigint",
    "fails": "bigint",
    "fail_rate_pct": "double",
}
LOT_FIELDS = {
    "optic_vendor": "string",
    "lot_code": "string",
    "units_built": "bigint",
    "units_returned": "bigint",
    "field_return_rate_pct": "double",
    "nff_count": "bigint",
}
MODE_FIELDS = {
    "failure_code": "string",
    "driver": "string",
    "n_present": "bigint",
    "fail_rate_present": "double",
    "n_absent": "bigint",
    "fail_rate_absent": "double",
    "lift_ratio": "double",
}
SCORECARD_FIELDS = {"driver": "string", "lift_ratio": "double"}

DEFAULT_MODE = "THERMAL_DRIFT"


def parse_report_lines(exports: DataFrame, report: str) -> DataFrame:
    """Split each line of a report type into ``fields``, skipping blank lines and known noise."""
    line = F.col("line")
    return (
        exports.filter(F.col("report") == report)
        .select(
            "snapshot_name",
            F.posexplode(F.split("file_text", "\n")).alias("index", "line"),
        )
        .withColumn("line", F.btrim(line, F.lit(PADDING)))
        .filter(
            (line != "") & ~line.startswith(MESSAGE_PREFIX) & ~line.contains(BANNER)
        )
        .withColumn("fields", evaluate_once(split_fields(line)))
        .select(
            "snapshot_name",
            (F.col("index") + 1).cast("bigint").alias("line_no"),
            "fields",
        )
    )


def coerce_and_drop(
    df: DataFrame, schema: Mapping[str, str], required: Sequence[str]
) -> DataFrame:
    """Parse string columns, nulling invalid values, and drop rows missing a required value."""
    parsed = {
        name: parse(F.when(~F.col(name).isin(*NULL_TOKENS), F.col(name)), kind)
        for name, kind in schema.items()
    }
    return df.withColumns(parsed).dropna(subset=list(required))


def parse_typed_rows(
    exports: DataFrame, report: str, schema: Mapping[str, str], required: Sequence[str]
) -> DataFrame:
    """Parse the valid rows of a report type, mapping fields to columns by position."""
    fields = F.col("fields")
    lines = parse_report_lines(exports, report).filter(F.size(fields) == len(schema))
    columns = [F.get(fields, index).alias(name) for index, name in enumerate(schema)]
    return coerce_and_drop(
        lines.select("snapshot_name", "line_no", *columns), schema, required
    )


def parse_overview_metrics(exports: DataFrame) -> DataFrame:
    """Extract the pass rate and run count from the first ``number,integer`` line of each overview.

    ``status`` is 'no_pair' if there is no such line and 'bad_number' if it cannot be parsed.
    """
    line_pattern = rf"(?:\A|\n)[{PADDING}]*+([0-9.]++,[0-9]++)[{PADDING}]*+(?:\n|\z)"
    pair = F.col("pair")
    pass_rate = parse(F.substring_index(pair, ",", 1), "double")
    run_count = parse(F.substring_index(pair, ",", -1), "bigint")
    is_valid = pass_rate.isNotNull() & run_count.isNotNull()
    status = F.when(pair == "", "no_pair").when(is_valid, "ok").otherwise("bad_number")
    return (
        exports.filter(F.col("report") == "overview")
        .withColumn("pair", F.regexp_extract("file_text", line_pattern, 1))
        .select(
            "snapshot_name",
            F.when(is_valid, pass_rate).alias("pass_rate_pct"),
            F.when(is_valid, run_count).alias("total_test_runs"),
            status.alias("status"),
        )
    )


def parse_pareto_rows(exports: DataFrame) -> DataFrame:
    """Parse the failure codes and counts from each Pareto export."""
    return parse_typed_rows(
        exports, "pareto", PARETO_FIELDS, required=list(PARETO_FIELDS)
    )


def parse_trend_points(exports: DataFrame) -> DataFrame:
    """Parse weekly trend points, keeping those with both a week and a failure rate to plot."""
    return parse_typed_rows(
        exports, "weekly", WEEKLY_FIELDS, ["build_week_start", "fail_rate_pct"]
    )


def top_lots(exports: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the ``top_n`` supplier lots by field return rate in each snapshot."""
    rate_col = "field_return_rate_pct"
    lots = parse_typed_rows(
        exports, "lots", LOT_FIELDS, required=["optic_vendor", "lot_code", rate_col]
    )
    ranked = lots.select(
        "snapshot_name", _rank_by(rate_col).alias("lot_rank"), *LOT_FIELDS
    )
    return ranked.filter(F.col("lot_rank") <= top_n)


def rank_drivers(exports: DataFrame) -> DataFrame:
    """Rank each scorecard's risk factors by lift, resolving column positions from its header."""
    fields = F.col("fields")
    lines = _scorecard_lines(exports).filter(
        ~F.col("is_header") & (F.size(fields) == F.size("header"))
    )
    columns = [
        F.get(fields, _header_index(name)).alias(name) for name in SCORECARD_FIELDS
    ]
    parsed = coerce_and_drop(
        lines.select("snapshot_name", "line_no", *columns),
        SCORECARD_FIELDS,
        list(SCORECARD_FIELDS),
    )
    rank = _rank_by("lift_ratio").alias("driver_rank")
    return parsed.select("snapshot_name", rank, *SCORECARD_FIELDS)


def find_missing_scorecard_columns(exports: DataFrame) -> DataFrame:
    """Return one row for each required column missing from a scorecard file's header."""
    files = exports.filter(F.col("report") == "scorecard").select(
        "file_name", "snapshot_name"
    )
    headers = (
        parse_report_lines(exports, "scorecard")
        .groupBy("snapshot_name")
        .agg(F.min_by("fields", "line_no").alias("header"))
    )
    missing = F.array_except(
        F.lit(list(SCORECARD_FIELDS)), F.coalesce("header", F.array())
    )
    return files.join(headers, "snapshot_name", "left").select(
        *files.columns, F.explode(missing).alias("missing_column")
    )


def mode_drilldown(exports: DataFrame, mode: str | None = None) -> DataFrame:
    """Rank a failure mode's risk factors by lift in each snapshot that contains the mode.

    If ``mode`` is None, each snapshot uses ``DEFAULT_MODE``, falling back to its first mode
    alphabetically.
    """
    parsed = parse_typed_rows(
        exports, "modes", MODE_FIELDS, ["failure_code", "driver", "lift_ratio"]
    )
    code = F.col("failure_code")
    if mode is None:
        window = Window.partitionBy("snapshot_name").orderBy(code != DEFAULT_MODE, code)
        selected = parsed.withColumn("choice", F.rank().over(window)).filter(
            F.col("choice") == 1
        )
    else:
        selected = parsed.filter(code == mode)
    return selected.select(
        "snapshot_name", _rank_by("lift_ratio").alias("driver_rank"), *MODE_FIELDS
    )


def build_panels(exports: DataFrame) -> dict[str, DataFrame]:
    """Build the six dashboard panels, keyed by source report type."""
    return {
        "overview": parse_overview_metrics(exports),
        "weekly": parse_trend_points(exports),
        "pareto": parse_pareto_rows(exports),
        "lots": top_lots(exports),
        "scorecard": rank_drivers(exports),
        "modes": mode_drilldown(exports),
    }


def summarize_snapshots(
    exports: DataFrame, panels: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per snapshot with each panel's headline metric, or null for an empty panel.

    The panels are unioned and aggregated once to avoid six joins.
    """
    key = "snapshot_name"
    is_top_driver = F.col("driver_rank") == 1
    trend_sort_key = F.struct("build_week_start", "line_no", "fail_rate_pct")
    pareto_sort_key = F.struct("fail_count", -F.col("line_no"), "failure_code")
    metrics = union_by_name(
        [
            exports.select(key),
            panels["overview"].select(key, "pass_rate_pct", "total_test_runs"),
            panels["weekly"].select(key, trend_sort_key.alias("point")),
            panels["pareto"].select(key, pareto_sort_key.alias("bar")),
            panels["lots"].filter(F.col("lot_rank") == 1).select(key, "lot_code"),
            panels["scorecard"]
            .filter(is_top_driver)
            .select(key, F.col("driver").alias("overall")),
            panels["modes"].filter(is_top_driver).select(key, "failure_code", "driver"),
        ]
    )
    return metrics.groupBy(key).agg(
        F.max("pass_rate_pct").alias("pass_rate_pct"),
        F.max("total_test_runs").alias("total_test_runs"),
        F.count("point").alias("trend_points"),
        F.max("point")["fail_rate_pct"].alias("latest_fail_rate_pct"),
        F.max("bar")["failure_code"].alias("top_failure_code"),
        F.max("lot_code").alias("top_lot_code"),
        F.max("overall").alias("top_driver"),
        F.max("failure_code").alias("shown_mode"),
        F.max("driver").alias("mode_top_driver"),
    )


def _rank_by(measure: str) -> Column:
    """Number each snapshot's rows by ``measure`` descending, breaking ties by line number."""
    window = Window.partitionBy("snapshot_name")
    return F.row_number().over(window.orderBy(F.desc(measure), "line_no"))


def _scorecard_lines(exports: DataFrame) -> DataFrame:
    window = Window.partitionBy("snapshot_name").orderBy("line_no")
    return parse_report_lines(exports, "scorecard").withColumns(
        {
            "header": F.first("fields").over(window),
            "is_header": F.row_number().over(window) == 1,
        }
    )


def _header_index(name: str) -> Column:
    """Return a column's zero-based header index, or -1 if absent, for which ``get`` yields null."""
    return (F.array_position("header", name) - 1).cast("int")
