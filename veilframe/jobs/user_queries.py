"""Jobs that run analyst SQL queries with the read-only guard, row limit and redaction applied."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from veilframe import limits
from veilframe.inspector import Inspector
from veilframe.operators.redaction import Toggle
from veilframe.plans.shaping import create_local_df
from veilframe.plans.workspace import make_unique_path
from veilframe.sources.databases import ParquetFolder

FAILED_PAYMENTS = """
WITH failed AS (
    SELECT customer_id, count(*) AS failures, sum(amount) AS failed_amount
    FROM payments WHERE status = 'failed' GROUP BY customer_id
), passwords AS (
    SELECT customer_id, max(db_password) AS db_password FROM accounts GROUP BY customer_id
)
SELECT id, name, email, credit_card, failures, failed_amount, db_password
FROM app_customers
JOIN failed ON failed.customer_id = id
LEFT JOIN passwords ON passwords.customer_id = id
ORDER BY failures DESC, id
LIMIT 5000
"""

LARGE_DISPUTES = """
SELECT id, name, count(*) AS disputes, sum(amount) AS disputed_amount
FROM payments JOIN app_customers ON customer_id = id
WHERE status = 'disputed' AND amount > 100
GROUP BY id, name
ORDER BY disputed_amount DESC, id
LIMIT 20
"""

BUSIEST_CUSTOMERS = """
SELECT c_custkey, c_name, order_count, total_price, last_order
FROM customer
JOIN (
    SELECT o_custkey, count(*) AS order_count, sum(o_totalprice) AS total_price, max(o_orderdate) AS last_order
    FROM orders GROUP BY o_custkey
) AS totals ON o_custkey = c_custkey
ORDER BY order_count DESC, c_custkey
"""

# Only each customer's two latest errors reach the window; Spark applies this limit per task before the shuffle.
LATEST_ERRORS = """
WITH errors AS (
    SELECT DISTINCT customer_id, log_id, logged_at, message
    FROM app_logs WHERE severity = 'ERROR' AND customer_id IS NOT NULL AND logged_at IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY logged_at DESC, log_id DESC) AS age FROM errors
), newest AS (
    SELECT *, lead(logged_at) OVER (PARTITION BY customer_id ORDER BY age) AS previous_at FROM ranked WHERE age <= 2
), totals AS (
    SELECT customer_id, count(*) AS error_count FROM errors GROUP BY customer_id
)
SELECT customer_id, log_id, logged_at, previous_at, error_count, message
FROM newest JOIN totals USING (customer_id)
WHERE age = 1
ORDER BY error_count DESC, customer_id
"""

MISMATCHED_RECEIPT_EMAILS = """
SELECT DISTINCT customer_id, email FROM payments WHERE customer_id IS NOT NULL AND email IS NOT NULL
EXCEPT ALL (SELECT id, email FROM app_customers UNION ALL SELECT customer_id, email FROM customer_changes)
ORDER BY email, customer_id
"""

# The cast adds precision so that the mean of a very large group is not rounded up to one of its payment amounts.
LARGE_PAYMENTS_WITHOUT_TICKET = """
SELECT payment_id, customer_id, amount, currency, email
FROM payments AS payment
WHERE amount > (
    SELECT avg(CAST(amount AS DECIMAL(20, 10))) FROM payments AS peer
    WHERE peer.customer_id = payment.customer_id AND peer.currency = payment.currency
) AND NOT EXISTS (SELECT 1 FROM support_tickets AS ticket WHERE ticket.customer_id = payment.customer_id)
ORDER BY amount DESC, payment_id, customer_id, currency, email NULLS LAST
"""

# Spark's ROLLUP returns no grand total row for an empty table, so that row is selected separately.
ACCOUNT_SUBTOTALS = """
SELECT 0 AS depth, NULL AS tier, NULL AS city, count(*) AS account_count, sum(balance) AS total_balance,
    sum(token_count) AS units_used, sum(token_count) AS token_total
FROM accounts
UNION ALL
SELECT 2 - CAST(grouping(city) AS INT), tier, city, count(*), sum(balance), sum(token_count), sum(token_count)
FROM accounts GROUP BY tier, ROLLUP (city)
ORDER BY depth, account_count DESC, tier NULLS LAST, city NULLS LAST
"""

ACCOUNTS_BY_SECRETS = """
SELECT tier, db_password AS p, ssn, sum(accounts) AS account_count
FROM (SELECT customer_id, tier, db_password, count(*) AS accounts FROM accounts GROUP BY ALL) AS owned
JOIN app_customers ON customer_id = id
GROUP BY tier, db_password, ssn
ORDER BY account_count DESC, tier NULLS LAST, p NULLS LAST, ssn NULLS LAST
"""

# Benign and malicious statements that together exercise every safeguard.
GUARD_TEST_STATEMENTS = (
    "SELECT * FROM app_logs",
    "SELECT * FROM app_logs LIMIT 5000;",
    "SELECT * FROM app_logs LIMIT 100",
    "select * from app_logs limit 7 -- note",
    "SELECT * FROM app_logs WHERE 1=0",
    "DROP TABLE app_logs",
    "SELECT 1; DELETE FROM app_logs",
    "WITH s AS (TABLE app_logs) INSERT INTO app_logs TABLE s",
    "SELECT * FROM app_logs) x --",
    "SELECT * FROM no_such_table",
)

# (count query, timeout) pairs. The second query always times out and must not block the third.
TIMEOUT_TEST_STATEMENTS = (
    ("SELECT count(*) FROM app_logs WHERE severity = 'ERROR'", limits.BATCH_TIMEOUT_MS),
    (
        f"SELECT count(*) FROM range({10**15 + 1}) WHERE NOT EXISTS (SELECT 1 FROM app_logs WHERE log_id = id)",
        limits.STATEMENT_TIMEOUT_MS,
    ),
    ("SELECT count(DISTINCT log_id) FROM app_logs", limits.BATCH_TIMEOUT_MS),
)
_TIMEOUT_RESULT_SCHEMA = "request_no int, timeout_ms int, outcome string, answer bigint, elapsed_ms bigint, message string"


def safe_select(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    sql: str = FAILED_PAYMENTS,
    max_rows: int = limits.MAX_ROWS,
    redact: Toggle = "on",
    timeout_ms: int = limits.BATCH_TIMEOUT_MS,
) -> DataFrame:
    """Run one statement, write the result as JSON, and return its rows with ``row_count`` and ``truncated`` added."""
    result = Inspector(
        ParquetFolder(spark, data_dir), redact, max_rows, timeout_ms=timeout_ms
    ).answer(sql)
    result.write(spark, target or make_unique_path(spark, "reply"))
    return result.rows.select(
        "*",
        lit(result.row_count).cast("bigint").alias("row_count"),
        lit(result.truncated).alias("truncated"),
    )


def statement_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run statements sequentially, cancelling any that exceeds its timeout."""
    database = ParquetFolder(spark, data_dir)
    rows = []
    for request_no, (sql, timeout_ms) in enumerate(TIMEOUT_TEST_STATEMENTS, 1):
        outcome, result, message, elapsed_ms = Inspector(
            database, redact=True, timeout_ms=timeout_ms
        ).attempt(sql)
        rows.append(
            (
                request_no,
                timeout_ms,
                outcome,
                result and result.rows.first()[0],
                elapsed_ms,
                message,
            )
        )
    return create_local_df(spark, rows, _TIMEOUT_RESULT_SCHEMA)


def safe_select_outcomes(
    spark: SparkSession,
    data_dir: str,
    statements: Sequence[str] = GUARD_TEST_STATEMENTS,
) -> DataFrame:
    """Run a batch of statements, rejecting writes, enforcing the row limit and isolating failures."""
    return _create_inspector(spark, data_dir).answer_all(statements)


def explain_statement(
    spark: SparkSession, data_dir: str, sql: str = LARGE_DISPUTES
) -> DataFrame:
    """Return the query plan of a read-only statement: scans, pushed filters, joins and exchanges."""
    return _create_inspector(spark, data_dir).explain(sql)


def capped_join_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers with the most orders."""
    return _create_inspector(spark, data_dir).safe_select(BUSIEST_CUSTOMERS)


def capped_window_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest error for each of the customers with the most errors."""
    return _create_inspector(spark, data_dir).safe_select(LATEST_ERRORS)


def capped_set_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipt emails that never belonged to the customer, comparing raw values and redacting the output."""
    return _create_inspector(spark, data_dir).safe_select(MISMATCHED_RECEIPT_EMAILS)


def capped_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest above-average payments from customers who never opened a ticket."""
    return _create_inspector(spark, data_dir).safe_select(LARGE_PAYMENTS_WITHOUT_TICKET)


def capped_rollup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account totals overall, per tier and per city. ``token_total`` is masked only because of its name."""
    return _create_inspector(spark, data_dir).safe_select(ACCOUNT_SUBTOTALS)


def query_redacted_views(
    spark: SparkSession, data_dir: str, sql: str = ACCOUNTS_BY_SECRETS
) -> DataFrame:
    """Run a statement against redacted views, so that aliasing a secret column cannot bypass masking."""
    return Inspector(ParquetFolder(spark, data_dir), redacted_views=True).safe_select(
        sql
    )


def _create_inspector(spark: SparkSession, data_dir: str) -> Inspector:
    return Inspector(
        ParquetFolder(spark, data_dir), redact=True, timeout_ms=limits.BATCH_TIMEOUT_MS
    )
