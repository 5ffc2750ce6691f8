"""DuckDB reference SQL for spelling normalization."""

from faultlens.domain import FAILURE_MODES
from faultlens.plans.data_quality_sql import union
from faultlens.schema import ALL_TABLES

_VALUE_COUNTS = union(
    f"""
    SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, {field.name} AS old_value,
           count(*) AS rows_changed
    FROM {table.name} WHERE {field.name} NOTNULL GROUP BY {field.name}
    """
    for table in ALL_TABLES
    for field in table.fields
    if field.dtype == "string" and field.name != "notes"
)

CONFORM_SPELLINGS = f"""
WITH uses AS (
    SELECT *, replace(column_name, 'confirmed_failure_mode', 'failure_code') AS vocabulary,
           lower(rtrim(old_value, ' ')) AS folded
    FROM ({_VALUE_COUNTS})
),
spellings AS (
    SELECT vocabulary, folded, old_value, sum(rows_changed) AS n,
           bool_or(table_name = 'built_unit' AND column_name = 'unit_serial') AS built
    FROM uses GROUP BY ALL
),
reported(vocabulary, spelling) AS (
    VALUES ('optic_vendor', 'OptiCore'), ('repair_action', 'NFF')
    UNION ALL SELECT 'failure_code', unnest({list(FAILURE_MODES)})
),
standards AS (
    SELECT s.vocabulary, folded,
           coalesce(min(spelling), min(old_value) FILTER (built),
                    first(old_value ORDER BY n DESC, old_value)) AS new_value
    FROM spellings s
    LEFT JOIN reported r ON r.vocabulary = s.vocabulary AND lower(spelling) = folded
    GROUP BY s.vocabulary, folded
)
SELECT table_name, column_name, old_value, new_value, rows_changed
FROM uses
JOIN spellings USING (vocabulary, folded, old_value)
JOIN standards USING (vocabulary, folded)
WHERE old_value <> new_value AND NOT built
"""
