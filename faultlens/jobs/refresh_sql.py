"""DuckDB SQL for the expected output of the load jobs."""

from faultlens.plans.data_quality_sql import typed_lines_sql, union
from faultlens.schema import ALL_TABLES, TEST_RUN, Table


def _key(table: Table) -> str:
    return "position" if table.has_generated_key else table.key


def _foreign_key_predicate(table: Table, parent_flag_column: str) -> str:
    checks = [
        f"{parent.key} IN (SELECT p.{_key(parent)} FROM {parent.name}_lines p WHERE p.{parent_flag_column})"
        for parent in table.parents
    ]
    return " AND ".join(checks) or "true"


# One CTE per table, flagging lines as ``placed`` (well-formed with valid foreign keys) and
# ``loaded`` (the first such line per key).
VALIDATED_LINES = ",".join(f"""
{table.name}_lines AS MATERIALIZED (
    SELECT *, placed AND position = min(position) FILTER (placed)
               OVER (PARTITION BY {_key(table)}) AS loaded
    FROM (SELECT *, well_formed AND {_foreign_key_predicate(table, "loaded")} AS placed
          FROM {typed_lines_sql(table)})
)""" for table in ALL_TABLES)

FULL_REFRESH = f"WITH {VALIDATED_LINES}\n" + union(f"""
    SELECT '{table.name}' AS table_name, count(*) AS data_lines,
           count(*) FILTER (t.loaded) AS loaded,
           count(*) FILTER (NOT well_formed) AS malformed,
           count(*) FILTER (well_formed AND NOT placed) AS orphaned,
           count(*) FILTER (placed AND NOT t.loaded) AS duplicates,
           max(position) FILTER (t.loaded AND {table.has_generated_key}) AS max_key
    FROM {table.name}_lines t
    """ for table in ALL_TABLES)

_VIOLATIONS = union(f"""
    SELECT '{table.name}' AS table_name, count(*) AS data_lines,
           count(*) FILTER (NOT well_formed) AS malformed,
           count(*) FILTER (well_formed AND NOT ({_foreign_key_predicate(table, "well_formed")})) AS orphans,
           count(*) FILTER (well_formed) - count(DISTINCT {_key(table)}) FILTER (well_formed)
               AS duplicate_keys
    FROM {table.name}_lines
    """ for table in ALL_TABLES)

STRICT_REFRESH = f"""
WITH {VALIDATED_LINES}
SELECT *, sum(malformed + orphans + duplicate_keys) OVER () = 0 AS published FROM ({_VIOLATIONS})
"""

STAGED_TEST_RUNS = f"""
SELECT file_name, line_no, {", ".join(TEST_RUN.field_names)}
FROM {typed_lines_sql(TEST_RUN)} WHERE well_formed
"""
