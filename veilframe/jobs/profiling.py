"""Profile tables that have no statistics or enforced key constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType

from veilframe.jobs.inputs import read_text_tables, read_table, read_tables
from veilframe.operators import catalog, key_discovery, keys, payloads, profiling
from veilframe.plans.shaping import repartition_small_input, union_all
from veilframe.sources.databases import ParquetFolder

WAREHOUSE_TABLES = tuple("""
    region nation customer supplier part orders lineitem events documents embeddings pages benchmark labels
    conversations
    """.split())
PROFILED_TABLES = ("app_customers", "accounts", "payments", "app_logs")
CHILD_TABLES = (
    "accounts",
    "profiles",
    "payments",
    "support_tickets",
    "webhooks",
    "app_logs",
)
PARENT_COLUMNS = (("app_customers", "id"), ("accounts", "account_id"))
FREE_TEXT_COLUMNS = {
    "app_logs": "message",
    "support_tickets": "body",
    "webhooks": "payload",
    "statement_log": "sql_text",
}

PRIMARY_KEYS = (
    ("app_customers", "id"),
    ("payments", "payment_id"),
    ("payments", "invoice_no,attempt"),
    ("app_logs", "log_id"),
    ("lineitem", "l_orderkey,l_linenumber"),
    ("conversations", "conv_id,turn"),
)
FOREIGN_KEYS = (
    ("app_logs", "customer_id", "app_customers", "id"),
    ("accounts", "customer_id", "app_customers", "id"),
    ("payments", "customer_id", "app_customers", "id"),
    ("payments", "account_id,customer_id", "accounts", "account_id,customer_id"),
    ("lineitem", "l_orderkey", "orders", "o_orderkey"),
)


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact row count, column count and size in bytes of each warehouse table."""
    return catalog.table_inventory(
        ParquetFolder(spark, data_dir), list(WAREHOUSE_TABLES)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null count and maximum string length of each column in the main tables."""
    return profiling.report_per_table(
        read_tables(spark, data_dir, *PROFILED_TABLES), profiling.column_profile
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column in the largest tables."""
    tables = read_tables(spark, data_dir, "app_logs", "payments", "statement_log")
    return profiling.report_per_table(tables, profiling.distinct_estimates)


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate string length quantiles for the free-text columns."""
    text_tables = {
        name: df.select(FREE_TEXT_COLUMNS[name])
        for name, df in read_tables(spark, data_dir, *FREE_TEXT_COLUMNS).items()
    }
    return profiling.report_per_table(
        text_tables, lambda df: profiling.length_quantiles(df, df.columns[0])
    )


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent redacted values in each text column."""
    return profiling.frequent_values(
        read_text_tables(spark, data_dir, "accounts", "payments", "app_logs")
    )


def json_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON paths in webhook payloads, with their types and frequencies."""
    webhooks_df = (
        read_table(spark, data_dir, "webhooks").select("hook_id", "payload").distinct()
    )
    return payloads.profile_json_paths(repartition_small_input(webhooks_df), "payload")


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each declared primary key is unique and non-null."""
    tables = read_tables(spark, data_dir, *{table for table, _ in PRIMARY_KEYS})
    return union_all(
        _prepend_literal_columns(
            keys.check_primary_key(tables[table], key.split(",")),
            table_name=table,
            key_columns=key,
        )
        for table, key in PRIMARY_KEYS
    )


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the referential integrity of each declared foreign key."""
    tables = read_tables(
        spark,
        data_dir,
        *{table for child, _, parent, _ in FOREIGN_KEYS for table in (child, parent)}
    )

    def check_constraint(
        child: str, child_key: str, parent: str, parent_key: str
    ) -> DataFrame:
        counts_df = keys.check_foreign_key(
            tables[child],
            keys.ForeignKeyTarget(
                child_key.split(","), tables[parent], parent_key.split(",")
            ),
        )
        return _prepend_literal_columns(
            counts_df,
            from_table=child,
            from_columns=child_key,
            to_table=parent,
            to_columns=parent_key,
        )

    return union_all(check_constraint(*constraint) for constraint in FOREIGN_KEYS)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that are duplicated, have conflicting versions, or reference a missing customer or account."""
    payments_df, customers_df, accounts_df = read_tables(
        spark, data_dir, "payments", "app_customers", "accounts"
    ).values()
    foreign_keys = {
        "missing_customer": keys.ForeignKeyTarget(
            ["customer_id"], customers_df, ["id"]
        ),
        "missing_account": keys.ForeignKeyTarget(
            ["account_id"], accounts_df, ["account_id"]
        ),
    }
    return keys.find_key_violations(payments_df, ["payment_id"], foreign_keys)


def candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the one- and two-column candidate keys of each table."""
    table_names = (
        "app_customers",
        "support_tickets",
        "payments",
        "catalog_tables",
        "catalog_columns",
    )
    return key_discovery.find_candidate_keys(read_tables(spark, data_dir, *table_names))


def candidate_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate foreign keys by measuring each bigint column's containment in the customer and account IDs."""
    tables = read_tables(spark, data_dir, "app_customers", *CHILD_TABLES)
    child_columns = [
        (name, field.name)
        for name in CHILD_TABLES
        for field in tables[name].schema
        if field.dataType == LongType()
    ]
    return key_discovery.find_candidate_foreign_keys(
        tables, child_columns, PARENT_COLUMNS
    )


def _prepend_literal_columns(df: DataFrame, **literals: str) -> DataFrame:
    return df.select(*[lit(value).alias(name) for name, value in literals.items()], "*")
