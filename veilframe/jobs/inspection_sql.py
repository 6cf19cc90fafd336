"""DuckDB reference queries for the inspection jobs."""

from veilframe.jobs.tables_sql import LISTED_RELATIONS, union

_STORED = (
    "app_customers",
    "accounts",
    "profiles",
    "payments",
    "support_tickets",
    "webhooks",
    "app_logs",
)
_ROW_COUNTS = union(
    f"SELECT 'public' AS schema_name, '{name}' AS table_name, count(*) AS found FROM {name}"
    for name in _STORED
)

TABLE_LISTING = f"""
WITH counts AS (
    {_ROW_COUNTS}
), sized AS (
    SELECT *, if(row_estimate >= 0, row_estimate, NULL) AS stored,
        [(total_bytes + (1::HUGEINT << (10 * step - 1))) >> (10 * step) FOR step IN [1, 2, 3, 4, 5]] AS amounts,
        coalesce(list_position([amount < 10240 FOR amount IN amounts], true), 5) AS unit
    FROM {LISTED_RELATIONS}
)
SELECT schema_name, table_name, coalesce(stored, found) AS row_estimate,
    stored IS NULL AND found IS NOT NULL AS row_estimate_exact,
    if(total_bytes < 10240, total_bytes || ' bytes', amounts[unit] || ' ' || ['kB', 'MB', 'GB', 'TB', 'PB'][unit])
        AS size,
    table_comment
FROM sized LEFT JOIN counts USING (schema_name, table_name)
ORDER BY schema_name, table_name
"""

ALL_PAYMENTS = "SELECT * FROM payments"
