"""DuckDB reference queries for the deterministic sampling jobs."""

from veilframe.jobs.rules_sql import redacted_columns
from veilframe.jobs.tables_sql import MASKED_ACCOUNT_COLUMNS

_REDACTED_LOG_COLUMNS = redacted_columns("service", "severity", "message")

FIRST_ACCOUNTS = f"""
SELECT * REPLACE ({redacted_columns("login", "city", "tier")}, {MASKED_ACCOUNT_COLUMNS})
FROM (FROM accounts ORDER BY account_id LIMIT 3)
"""

SAMPLED_LOG_LINES = f"""
SELECT * REPLACE ({_REDACTED_LOG_COLUMNS})
FROM (FROM (SELECT DISTINCT * FROM app_logs) ORDER BY md5('42:' || log_id), log_id LIMIT 100)
"""

LOG_LINES_PER_SERVICE = f"""
SELECT * REPLACE ({_REDACTED_LOG_COLUMNS})
FROM (
    SELECT *, count(*) OVER (PARTITION BY service) AS group_rows FROM (SELECT DISTINCT * FROM app_logs)
    QUALIFY row_number() OVER (PARTITION BY service ORDER BY md5('42:' || log_id), log_id) <= 10
)
"""

CUSTOMER_SUBSET = f"""
SELECT table_name, row_id, customer_id, {redacted_columns("sample_text")}
FROM (
    SELECT 'app_customers' AS table_name, id AS row_id, id AS customer_id, email AS sample_text FROM app_customers
    UNION ALL SELECT 'accounts', account_id, customer_id, login FROM accounts
    UNION ALL SELECT 'payments', payment_id, customer_id, memo FROM payments
    UNION ALL SELECT 'support_tickets', ticket_id, customer_id, subject FROM support_tickets
)
WHERE customer_id IN (SELECT id FROM app_customers ORDER BY md5('42:' || id), id LIMIT 100)
"""
