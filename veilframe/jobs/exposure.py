"""Locate sensitive data, detect leaks and evaluate the redaction rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, flatten

from veilframe.functions.json_documents import json_member_names
from veilframe.jobs.inputs import (
    CUSTOMER_FIELDS,
    read_text_tables,
    read_tables,
    read_text_table,
)
from veilframe.operators import exposure, leaks, rule_audit, triage
from veilframe.operators.profiling import report_per_table
from veilframe.plans.shaping import repartition_small_input


def exposure_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure sensitive data exposure by category for each text column."""
    table_names = (
        "app_customers",
        "accounts",
        "payments",
        "support_tickets",
        "app_logs",
    )
    return exposure.exposure_by_column(read_text_tables(spark, data_dir, *table_names))


def exposure_by_nested_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure sensitive data exposure by category for each path in the profiles' structs, arrays and maps."""
    return exposure.exposure_by_path(read_text_tables(spark, data_dir, "profiles"))


def exposure_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the categories of sensitive data in each customer's logs, tickets and payment memos."""
    tables = read_tables(
        spark, data_dir, "app_customers", "app_logs", "support_tickets", "payments"
    )
    sources = {
        "log_lines": exposure.TextSource(
            repartition_small_input(tables["app_logs"]), "log_id", "message"
        ),
        "tickets": exposure.TextSource(
            repartition_small_input(tables["support_tickets"]), "ticket_id", "body"
        ),
        "payment_memos": exposure.TextSource(
            repartition_small_input(tables["payments"]), "payment_id", "memo"
        ),
    }
    return exposure.exposure_by_owner(
        tables["app_customers"].selectExpr("id AS customer_id"), sources
    )


def estimate_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a random sample to estimate the fraction of each text column that a full redaction run would change."""
    table_names = ("app_customers", "payments", "support_tickets", "app_logs")
    return exposure.estimate_exposure(read_tables(spark, data_dir, *table_names))


def leaked_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fingerprints of service keys found in logs, tickets and statements, so the keys can be rotated."""
    columns_by_table = {
        "app_logs": ("log_id", "logged_at", "message"),
        "support_tickets": ("ticket_id", "opened_at", "body"),
        "statement_log": ("statement_id", "issued_at", "sql_text"),
    }
    tables = read_text_tables(spark, data_dir, *columns_by_table)
    return leaks.find_leaked_credentials(
        {name: df.select(*columns_by_table[name]) for name, df in tables.items()}
    )


def leaked_key_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose stored billing key appears in the logs."""
    logs_df, customers_df = read_tables(
        spark, data_dir, "app_logs", "app_customers"
    ).values()
    return leaks.find_leaked_key_owners(
        repartition_small_input(logs_df),
        customers_df.select("id", "stripe_key"),
        "stripe_key",
    )


def residual_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a customer's known values remain in their log lines after redaction."""
    logs_df, customers_df = read_tables(
        spark, data_dir, "app_logs", "app_customers"
    ).values()
    return leaks.measure_residual_leaks(
        repartition_small_input(logs_df),
        customers_df.withColumnRenamed("id", "customer_id"),
        CUSTOMER_FIELDS,
    )


def high_entropy_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long, high-entropy tokens that remain in redacted logs and may be secrets without a prefix."""
    return leaks.find_high_entropy_tokens(
        read_text_table(spark, data_dir, "app_logs"), "log_id", "message"
    )


def unredacted_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find profiles and webhooks with PII in map keys or JSON keys, which are not redacted."""
    profiles_df, webhooks_df = read_text_tables(
        spark, data_dir, "profiles", "webhooks"
    ).values()
    map_keys = flatten(array_compact(array(F.map_keys("attrs"), F.map_keys("counts"))))
    keys_by_table = {
        "profiles": profiles_df.select("profile_id", map_keys),
        "webhooks": webhooks_df.select("hook_id", json_member_names(col("payload"))),
    }
    return report_per_table(
        keys_by_table,
        lambda df: leaks.leaking_names(df.toDF("id", "names"), "id", col("names")),
    )


def redacted_error_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group error log lines by redacted message."""
    return triage.group_errors(read_text_table(spark, data_dir, "app_logs"))


def rule_shadowing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rule's log matches in isolation and in the chain, where earlier rules can hide or create matches."""
    return rule_audit.measure_rule_shadowing(
        read_text_table(spark, data_dir, "app_logs"), "message"
    )


def second_pass_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check idempotency by finding log lines that a second redaction pass would change."""
    return rule_audit.find_non_idempotent_redactions(
        read_text_table(spark, data_dir, "app_logs"), "log_id", "message"
    )


def card_checksum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count card number matches per service that fail the checksum and are likely false positives."""
    return rule_audit.audit_card_checksums(
        read_text_table(spark, data_dir, "app_logs"), "log_id", "message", by="service"
    )


def review_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for each sensitive data category against manually labelled tickets."""
    tickets_df = read_text_table(spark, data_dir, "support_tickets")
    return rule_audit.evaluate_against_labels(
        tickets_df, ["subject", "body"], "review_label"
    )
