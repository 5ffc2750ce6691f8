"""Data quality and constraint checks in DuckDB SQL."""

from collections.abc import Iterable

from faultlens.plans.shared_sql import try_parse
from faultlens.schema import ALL_TABLES, BUILT_UNIT, MASTER_TABLES, Field, Table


def union(statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def data_lines_sql(table: Table) -> str:
    """Build a subquery that selects a table's data lines with ``position`` and ``fields``."""
    return rf"""(
    SELECT table_name, file_name, line_no,
           row_number() OVER (ORDER BY file_name, line_no) AS position,
           string_split(regexp_replace(line_text, '\r$', ''), ',') AS fields
    FROM {"master_line" if table in MASTER_TABLES else "feed_line"}
    WHERE table_name = '{table.name}' AND line_no > 1 AND line_text NOT IN ('', chr(13))
)"""


def typed_lines_sql(table: Table) -> str:
    """Extend ``data_lines_sql`` with typed columns, violated ``rules`` and ``well_formed``."""
    raw_exprs = {
        field: f"nullif(fields[{i}], '')"
        for i, field in enumerate(table.fields, start=1)
    }
    columns = ", ".join(
        f"{try_parse(expr, f.dtype)} AS {f.name}" for f, expr in raw_exprs.items()
    )
    rules = ", ".join(
        _violated_rule_sql(field, expr) for field, expr in raw_exprs.items()
    )
    return f"""(
    SELECT *, {columns}, len(fields) = {len(raw_exprs)} AS complete, [{rules}] AS rules,
           complete AND list_count(rules) = 0 AS well_formed
    FROM {data_lines_sql(table)}
)"""


def _violated_rule_sql(field: Field, expr: str) -> str:
    if field.dtype == "string":
        check = f"length({expr}) > {field.max_length} THEN 'length'"
    elif field.is_bit:
        check = f"{expr} NOT IN ('0', '1') THEN 'type'"
    else:
        check = f"{field.name} ISNULL THEN 'type'"
    return f"CASE WHEN {expr} ISNULL THEN if({field.required}, 'required', NULL) WHEN {check} END"


ASSIGN_KEYS = union(
    f"SELECT table_name, file_name, line_no, position AS row_key FROM {data_lines_sql(table)}"
    for table in ALL_TABLES
    if table.has_generated_key
)

CHECK_COLUMNS = union(f"""
    SELECT *, count(*) AS violations FROM (
        SELECT table_name, unnest(if(complete, {table.field_names}, ['*'])) AS column_name,
               unnest(if(complete, rules, ['field_count'])) AS rule
        FROM {typed_lines_sql(table)}
    ) WHERE rule NOTNULL GROUP BY ALL
    """ for table in ALL_TABLES)

_KEYS = union(
    [
        *(f"SELECT '{t.name}', {t.key}::VARCHAR FROM {t.name}" for t in ALL_TABLES),
        f"SELECT 'delivered_units', nullif(fields[1], '') FROM {data_lines_sql(BUILT_UNIT)}",
    ]
)

CHECK_PRIMARY_KEY = f"""
SELECT *, count(*) AS row_count FROM ({_KEYS}) keys(source, key_value)
GROUP BY source, key_value HAVING row_count > 1 OR key_value ISNULL
"""

CHECK_FOREIGN_KEYS = union(f"""
    SELECT '{child.name}' AS child_table, '{parent.key}' AS child_column, count(*) AS child_rows,
           count(missing) AS orphans, count(DISTINCT missing) AS missing_keys
    FROM (
        SELECT if(p.{parent.key} ISNULL, c.{parent.key}, NULL) AS missing
        FROM {child.name} c LEFT JOIN {parent.name} p USING ({parent.key})
    )
    """ for child in ALL_TABLES for parent in child.parents)
