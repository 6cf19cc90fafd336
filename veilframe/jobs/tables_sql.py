"""Application table schemas and SQL fragments shared by the DuckDB reference queries."""

from collections.abc import Iterable

from veilframe.jobs.rules_sql import masked_text, masked_value, redacted

COLUMNS = {
    table: [tuple(column.split()) for column in columns.split(", ")]
    for table, columns in {
        "app_customers": "id bigint, name string, email string, phone string, ssn string, credit_card string, "
        "stripe_key string, session_jwt string, last_ip string",
        "accounts": "account_id bigint, customer_id bigint, login string, city string, tier string, "
        "balance decimal(12,2), created_at timestamp_ntz, db_password string, user_api_key string, "
        "oauth_token string, pwd string, token_count int, has_password boolean, credential_score double, "
        "secret_pin decimal(6,0), private_key binary, token_issued date",
        "payments": "payment_id bigint, customer_id bigint, account_id bigint, invoice_no string, attempt int, "
        "email string, amount decimal(12,2), currency string, status string, paid_at timestamp_ntz, memo string",
        "support_tickets": "ticket_id bigint, customer_id bigint, opened_at timestamp_ntz, subject string, "
        "body string, review_label int",
        "app_logs": "log_id bigint, logged_at timestamp_ntz, service string, severity string, customer_id bigint, "
        "message string",
    }.items()
}
TEXT_COLUMNS = {
    table: [name for name, dtype in columns if dtype == "string"]
    for table, columns in COLUMNS.items()
}

_SECRET_TEXT_COLUMNS = ("db_password", "user_api_key", "oauth_token", "pwd")
_SECRET_NON_TEXT_COLUMNS = (
    "token_count",
    "has_password",
    "credential_score",
    "secret_pin",
    "private_key",
)
MASKED_ACCOUNT_COLUMNS = ", ".join(
    [f"{masked_text(name)} AS {name}" for name in _SECRET_TEXT_COLUMNS]
    + [f"{masked_value(name)} AS {name}" for name in _SECRET_NON_TEXT_COLUMNS]
)

LISTED_RELATIONS = """(
    FROM catalog_tables WHERE kind IN ('r', 'p', 'v', 'm') AND schema_name NOT IN ('pg_catalog', 'information_schema')
)"""


def union(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(queries)


def redacted_cells(*tables: str) -> str:
    """Build a subquery that returns ``table_name, column_name, raw, value`` for every text cell in the tables."""
    cells_sql = union(
        f"SELECT '{table}' AS table_name, '{name}' AS column_name, {name} AS raw FROM {table}"
        for table in tables
        for name in TEXT_COLUMNS[table]
    )
    value_sql = f"if(column_name IN {_SECRET_TEXT_COLUMNS}, {masked_text('raw')}, {redacted('raw')})"
    return f"(SELECT *, {value_sql} AS value FROM ({cells_sql}))"
