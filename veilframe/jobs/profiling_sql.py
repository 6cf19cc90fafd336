"""DuckDB reference queries for the profiling jobs that produce exact results."""

from itertools import combinations

from veilframe.jobs.tables_sql import COLUMNS, redacted_cells, union

_KEY_CANDIDATE_COLUMNS = {
    **{
        table: [name for name, _ in COLUMNS[table]]
        for table in ("app_customers", "support_tickets", "payments")
    },
    "catalog_tables": "table_id schema_name table_name kind row_estimate total_bytes table_comment".split(),
    "catalog_columns": "table_id ordinal column_name data_type is_nullable column_default max_length pk_position "
    "ref_table_id ref_column".split(),
}
_ID_COLUMNS = {
    "accounts": ("account_id", "customer_id"),
    "profiles": ("profile_id", "customer_id"),
    "payments": ("payment_id", "customer_id", "account_id"),
    "support_tickets": ("ticket_id", "customer_id"),
    "webhooks": ("hook_id", "customer_id"),
    "app_logs": ("log_id", "customer_id"),
}


def column_stats_sql(column: str, data_type: str) -> str:
    """Build the ``row_count``, ``null_count`` and ``observed_max_length`` aggregates for a column."""
    max_length_sql = f"max(length({column}))" if data_type == "string" else "NULL"
    return f"count(*) AS row_count, count(*) - count({column}) AS null_count, {max_length_sql}::INT AS observed_max_length"


def _all_not_null_sql(columns: str) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in columns.split(","))


def _primary_key_check_sql(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{key}' AS key_columns, (SELECT count(*) FROM {table}) AS row_count,
    (SELECT count(*) FROM {table} WHERE NOT ({_all_not_null_sql(key)})) AS null_key_rows,
    count(*) AS duplicated_keys, coalesce(sum(copies - 1), 0)::BIGINT AS surplus_rows
FROM (SELECT count(*) AS copies FROM {table} WHERE {_all_not_null_sql(key)} GROUP BY {key} HAVING count(*) > 1)"""


def _foreign_key_check_sql(
    child: str, child_key: str, parent: str, parent_key: str
) -> str:
    join_condition = " AND ".join(
        f"{child}.{a} = {parent}.{b}"
        for a, b in zip(child_key.split(","), parent_key.split(","))
    )
    return f"""
SELECT '{child}' AS from_table, '{child_key}' AS from_columns, '{parent}' AS to_table, '{parent_key}' AS to_columns,
    (SELECT count(*) FROM {child} WHERE {_all_not_null_sql(child_key)}) AS checked_rows,
    (SELECT count(*) FROM {child} WHERE NOT ({_all_not_null_sql(child_key)})) AS null_key_rows,
    count(*) AS orphan_rows, count(DISTINCT [{child_key}]) AS orphan_keys
FROM {child} WHERE {_all_not_null_sql(child_key)} AND NOT EXISTS (FROM {parent} WHERE {join_condition})"""


def _is_unique_key_sql(*column_names: str) -> str:
    columns = ",".join(column_names)
    return f"count(DISTINCT row({columns})) FILTER ({_all_not_null_sql(columns)}) = count(*)"


def _candidate_key_sql(table: str, key: tuple[str, ...]) -> str:
    minimality_check = "".join(
        f" AND NOT {_is_unique_key_sql(name)}" for name in key if len(key) > 1
    )
    return (
        f"SELECT '{table}' AS table_name, '{','.join(key)}' AS key_columns, {len(key)} AS width "
        f"FROM {table} HAVING count(*) > 0 AND {_is_unique_key_sql(*key)}{minimality_check}"
    )


def _containment_sql(child: str, child_key: str, parent: str, parent_key: str) -> str:
    return f"""
SELECT '{child}' AS from_table, '{child_key}' AS from_column, '{parent}' AS to_table, '{parent_key}' AS to_column,
    count(DISTINCT child.{child_key}) AS distinct_values, count(DISTINCT parent.{parent_key}) AS matched_values
FROM {child} AS child LEFT JOIN {parent} AS parent ON child.{child_key} = parent.{parent_key}"""


COLUMN_PROFILES = union(
    f"SELECT '{table}' AS table_name, '{name}' AS column_name, {ordinal} AS ordinal, '{data_type}' AS data_type, "
    f"{column_stats_sql(name, data_type)} FROM {table}"
    for table in ("app_customers", "accounts", "payments", "app_logs")
    for ordinal, (name, data_type) in enumerate(COLUMNS[table], 1)
)

MOST_COMMON_VALUES = f"""
SELECT table_name, column_name,
    row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, value)::INT AS value_rank,
    value, count(*) AS row_count
FROM {redacted_cells("accounts", "payments", "app_logs")}
WHERE raw IS NOT NULL
GROUP BY table_name, column_name, value
QUALIFY value_rank <= 10
"""

PRIMARY_KEY_CHECKS = f"""
SELECT *, null_key_rows = 0 AND duplicated_keys = 0 AS holds FROM (
    {_primary_key_check_sql("app_customers", "id")}
    UNION ALL {_primary_key_check_sql("payments", "payment_id")}
    UNION ALL {_primary_key_check_sql("payments", "invoice_no,attempt")}
    UNION ALL {_primary_key_check_sql("app_logs", "log_id")}
    UNION ALL {_primary_key_check_sql("lineitem", "l_orderkey,l_linenumber")}
    UNION ALL {_primary_key_check_sql("conversations", "conv_id,turn")}
)
"""

FOREIGN_KEY_CHECKS = f"""
SELECT *, orphan_rows = 0 AS holds FROM (
    {_foreign_key_check_sql("app_logs", "customer_id", "app_customers", "id")}
    UNION ALL {_foreign_key_check_sql("accounts", "customer_id", "app_customers", "id")}
    UNION ALL {_foreign_key_check_sql("payments", "customer_id", "app_customers", "id")}
    UNION ALL {_foreign_key_check_sql("payments", "account_id,customer_id", "accounts", "account_id,customer_id")}
    UNION ALL {_foreign_key_check_sql("lineitem", "l_orderkey", "orders", "o_orderkey")}
)
"""

PAYMENT_KEY_VIOLATIONS = """
SELECT payment_id, count(*) AS row_count, count(DISTINCT payment) AS versions,
    bool_or(payment.customer_id IS NOT NULL AND app_customers.id IS NULL) AS missing_customer,
    bool_or(payment.account_id IS NOT NULL AND accounts.account_id IS NULL) AS missing_account
FROM payments AS payment
LEFT JOIN app_customers ON payment.customer_id = app_customers.id
LEFT JOIN accounts ON payment.account_id = accounts.account_id
GROUP BY payment_id
HAVING row_count > 1 OR missing_customer OR missing_account
"""

MINIMAL_KEYS = union(
    _candidate_key_sql(table, key)
    for table, columns in _KEY_CANDIDATE_COLUMNS.items()
    for width in (1, 2)
    for key in combinations(columns, width)
)

_CONTAINMENTS = union(
    _containment_sql(child, child_key, parent, parent_key)
    for child, columns in _ID_COLUMNS.items()
    for child_key in columns
    for parent, parent_key in (("app_customers", "id"), ("accounts", "account_id"))
    if parent != child
)

ID_CONTAINMENTS = f"""
SELECT *, matched_values / nullif(distinct_values, 0) AS containment,
    distinct_values > 0 AND 10 * matched_values >= 9 * distinct_values AS is_candidate
FROM ({_CONTAINMENTS})
"""
