"""DuckDB reference queries for the row-limited, redacted results of the analyst queries."""

from veilframe.jobs.rules_sql import masked_text, masked_value, redacted_columns

FAILED_PAYMENTS_RESULT = f"""
SELECT id, {redacted_columns("name", "email", "credit_card")}, failures, failed_amount,
    {masked_text("db_password")} AS db_password, count(*) OVER () AS row_count, count(*) OVER () = 100 AS truncated
FROM (
    SELECT id, name, app_customers.email, credit_card, count(*) AS failures,
        sum(amount)::DECIMAL(22, 2) AS failed_amount,
        (SELECT max(db_password) FROM accounts WHERE accounts.customer_id = id) AS db_password
    FROM app_customers JOIN payments ON customer_id = id
    WHERE status = 'failed'
    GROUP BY id, name, app_customers.email, credit_card
    ORDER BY failures DESC, id LIMIT 100
)
"""

BUSIEST_CUSTOMERS_RESULT = f"""
SELECT * REPLACE ({redacted_columns("c_name")})
FROM (
    SELECT c_custkey, c_name, count(*) AS order_count, sum(o_totalprice) AS total_price, max(o_orderdate) AS last_order
    FROM orders JOIN customer ON o_custkey = c_custkey
    GROUP BY c_custkey, c_name ORDER BY order_count DESC, c_custkey LIMIT 100
)
"""

LATEST_ERRORS_RESULT = f"""
SELECT * REPLACE ({redacted_columns("message")})
FROM (
    SELECT customer_id, log_id, logged_at, lag(logged_at) OVER in_time AS previous_at,
        count(*) OVER (PARTITION BY customer_id) AS error_count, message
    FROM (SELECT DISTINCT * FROM app_logs)
    WHERE severity = 'ERROR' AND customer_id IS NOT NULL AND logged_at IS NOT NULL
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY logged_at, log_id)
    QUALIFY row_number() OVER in_time = error_count
    ORDER BY error_count DESC, customer_id LIMIT 100
)
"""

MISMATCHED_RECEIPT_EMAILS_RESULT = f"""
SELECT customer_id, {redacted_columns("email")}
FROM (
    SELECT customer_id, email FROM payments WHERE customer_id IS NOT NULL AND email IS NOT NULL
    EXCEPT SELECT id, email FROM app_customers
    EXCEPT SELECT customer_id, email FROM customer_changes
    ORDER BY email, customer_id LIMIT 100
)
"""

LARGE_PAYMENTS_WITHOUT_TICKET_RESULT = f"""
SELECT payment_id, customer_id, amount, {redacted_columns("currency", "email")}
FROM (
    SELECT payment_id, customer_id, amount, currency, email
    FROM payments ANTI JOIN support_tickets USING (customer_id)
    WHERE customer_id IS NOT NULL AND currency IS NOT NULL
    WINDOW peers AS (PARTITION BY customer_id, currency)
    QUALIFY amount * count(amount) OVER peers > sum(amount) OVER peers
    ORDER BY amount DESC, payment_id, customer_id, currency, email NULLS LAST LIMIT 100
)
"""

ACCOUNT_SUBTOTALS_RESULT = f"""
SELECT depth, {redacted_columns("tier", "city")}, account_count, total_balance, units_used,
    {masked_value("units_used")} AS token_total
FROM (
    SELECT (2 - grouping(tier) - grouping(city))::INT AS depth, tier, city, count(*) AS account_count,
        sum(balance)::DECIMAL(22, 2) AS total_balance, sum(token_count)::BIGINT AS units_used
    FROM accounts GROUP BY ROLLUP (tier, city)
    ORDER BY depth, account_count DESC, tier NULLS LAST, city NULLS LAST LIMIT 100
)
"""

ACCOUNTS_BY_SECRETS_RESULT = f"""
SELECT tier, p, ssn, count(*) AS account_count
FROM (SELECT customer_id, {redacted_columns("tier")}, {masked_text("db_password")} AS p FROM accounts)
JOIN (SELECT id, {redacted_columns("ssn")} FROM app_customers) ON customer_id = id
GROUP BY tier, p, ssn
ORDER BY account_count DESC, tier NULLS LAST, p NULLS LAST, ssn NULLS LAST LIMIT 100
"""
