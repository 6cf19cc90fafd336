"""DuckDB reference queries for the streaming jobs' output once all input has been processed."""

from veilframe.jobs.profiling_sql import column_stats_sql
from veilframe.jobs.rules_sql import markers, redacted, redacted_columns
from veilframe.jobs.statements_sql import CLASSIFIED_STATEMENTS
from veilframe.jobs.tables_sql import COLUMNS, union

DELIVERED_LOG_LINES = f"""
SELECT * REPLACE ({redacted_columns("service", "severity", "message")}) FROM (SELECT DISTINCT * FROM app_logs)
"""

HOURLY_MARKERS = f"""
SELECT date_trunc('hour', logged_at) AS hour_start, service, kind, count(*) AS markers,
    count(DISTINCT log_id) AS log_lines
FROM (SELECT *, unnest({markers(redacted("message"))}) AS kind FROM (SELECT DISTINCT * FROM app_logs))
WHERE logged_at IS NOT NULL
GROUP BY hour_start, service, kind
"""

ROUTED_STATEMENTS = f"""
SELECT statement_id, if(reason IS NULL, 'accepted', 'rejected') AS destination, reason, db_user, issued_at,
    {redacted("sql_text")} AS safe_text
FROM {CLASSIFIED_STATEMENTS}
"""

REJECTION_BURSTS = f"""
WITH refused AS (
    SELECT db_user, issued_at,
        issued_at > lag(issued_at) OVER (PARTITION BY db_user ORDER BY issued_at) + INTERVAL 300 SECONDS AS opens
    FROM {CLASSIFIED_STATEMENTS} WHERE reason IS NOT NULL AND db_user IS NOT NULL
)
SELECT db_user, min(issued_at) AS first_at, max(issued_at) AS last_at, count(*) AS rejections
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY db_user ORDER BY issued_at) AS burst FROM refused)
GROUP BY db_user, burst HAVING count(*) >= 3
"""

DAILY_PAYMENT_PROFILE = union(
    f"SELECT paid_at::DATE AS paid_on, '{name}' AS column_name, {column_stats_sql(name, data_type)} FROM payments GROUP BY 1"
    for name, data_type in COLUMNS["payments"]
)
