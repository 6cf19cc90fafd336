"""DuckDB reference queries for the output of the delivery jobs."""

from veilframe.jobs.rules_sql import redacted, redacted_columns
from veilframe.jobs.statements_sql import CLASSIFIED_STATEMENTS
from veilframe.jobs.tables_sql import TEXT_COLUMNS

_CUSTOMER_FIELDS = TEXT_COLUMNS["app_customers"]

EXPORTED_PAYMENTS = f"""
SELECT * REPLACE (
    {redacted_columns(*TEXT_COLUMNS["payments"])},
    amount::VARCHAR AS amount,
    replace(strftime(paid_at, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS paid_at
), 11 AS member_count
FROM payments
"""

CUSTOMER_MIRROR = f"""
WITH winners AS (
    FROM customer_changes
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT id, {redacted_columns(*_CUSTOMER_FIELDS)}, last_change_id
FROM (
    SELECT customer_id AS id, {", ".join(_CUSTOMER_FIELDS)}, change_id AS last_change_id FROM winners WHERE op <> 'delete'
    UNION ALL SELECT *, NULL FROM app_customers WHERE id NOT IN (SELECT customer_id FROM winners)
)
"""

STATEMENT_ARCHIVE = f"""
SELECT statement_id, issued_at::DATE AS issued_on, session_id, db_user, reason IS NULL AS is_read_only, reason,
    {redacted("normalized")} AS safe_text
FROM {CLASSIFIED_STATEMENTS}
"""
