"""Redact whole tables using either all rules or a single rule group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, map_entries, sort_array

from veilframe.functions import rules, text
from veilframe.jobs.inputs import read_table, read_text_table
from veilframe.operators import redaction


def redact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer table with redaction enabled."""
    return redaction.redact_if(read_text_table(spark, data_dir, "app_customers"), "ON")


def redact_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all redaction rules to each log message."""
    logs_df = read_text_table(spark, data_dir, "app_logs")
    return logs_df.select("log_id", text.redact_text(col("message")).alias("message"))


def mask_secret_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask account columns whose names indicate a secret, regardless of their contents."""
    return redaction.mask_secret_columns(read_table(spark, data_dir, "accounts"))


def redact_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact profiles recursively. Maps are converted to sorted entry arrays so that rows can be compared."""
    profiles_df = redaction.redact_table(read_text_table(spark, data_dir, "profiles"))
    return profiles_df.withColumns(
        {name: sort_array(map_entries(name)) for name in ("attrs", "counts")}
    )


def redact_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact webhook payloads by JSON key and value, falling back to the text rules for malformed JSON."""
    webhooks_df = redaction.redact_json_column(
        read_text_table(spark, data_dir, "webhooks"), "payload"
    )
    return webhooks_df.select("hook_id", "is_json", "payload", "text_values")


def redact_long_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact the full text of long multilingual documents and flag those that changed."""
    return redaction.redact_and_flag(
        read_text_table(spark, data_dir, "documents").select("doc_id", "text"), "text"
    )


def redact_private_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact private key blocks in log messages."""
    return _redact_logs(spark, data_dir, rules.PRIVATE_KEYS)


def redact_jwts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact JSON Web Tokens (JWTs) in log messages."""
    return _redact_logs(spark, data_dir, rules.JWTS)


def redact_vendor_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact vendor API keys, identified by prefix, in log messages."""
    return _redact_logs(spark, data_dir, rules.VENDOR_KEYS)


def redact_assigned_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact the values of secret key-value pairs in log messages, preserving the key names."""
    return _redact_logs(spark, data_dir, rules.SECRET_ASSIGNMENTS)


def redact_bearer_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact bearer tokens in log messages, including the authorization scheme."""
    return _redact_logs(spark, data_dir, rules.BEARER_TOKENS)


def redact_card_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact anything matching the payment card number pattern in log messages."""
    return _redact_logs(spark, data_dir, rules.CARD_NUMBERS)


def redact_ssns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact US Social Security numbers in log messages."""
    return _redact_logs(spark, data_dir, rules.SSNS)


def redact_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact email addresses in support ticket bodies."""
    tickets_df = read_text_table(spark, data_dir, "support_tickets").select(
        "ticket_id", "body"
    )
    return redaction.redact_and_count(tickets_df, "body", rules.EMAILS)


def redact_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact international and US phone numbers in log messages."""
    return _redact_logs(spark, data_dir, rules.PHONES)


def redact_ip_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact IPv4 and IPv6 addresses in log messages, preserving hostnames and class paths."""
    return _redact_logs(spark, data_dir, rules.IP_ADDRESSES)


def _redact_logs(
    spark: SparkSession, data_dir: str, rule_group: Sequence[rules.Rule]
) -> DataFrame:
    logs_df = read_text_table(spark, data_dir, "app_logs").select("log_id", "message")
    return redaction.redact_and_count(logs_df, "message", rule_group)
