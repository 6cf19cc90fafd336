"""DuckDB reference queries for the redaction jobs."""

from veilframe.jobs.rules_sql import (
    VENDOR_RULES,
    SqlRule,
    masked_text,
    masked_value,
    redacted,
    redacted_columns,
    rules_of,
    is_secret_name_sql,
)
from veilframe.jobs.tables_sql import MASKED_ACCOUNT_COLUMNS, TEXT_COLUMNS


def _counted(
    rules: tuple[SqlRule, ...],
    table: str = "app_logs",
    key_column: str = "log_id",
    text_column: str = "message",
) -> str:
    match_count_sql = " + ".join(
        rule.counted(redacted("raw", rules[:index])) for index, rule in enumerate(rules)
    )
    return f"""
SELECT {key_column}, {redacted("raw", rules)} AS {text_column}, ({match_count_sql})::INT AS matches
FROM (SELECT {key_column}, {text_column} AS raw FROM {table})
"""


REDACTED_CUSTOMERS = (
    f"SELECT id, {redacted_columns(*TEXT_COLUMNS['app_customers'])} FROM app_customers"
)

REDACTED_MESSAGES = f"SELECT log_id, {redacted_columns('message')} FROM app_logs"

REDACTED_ACCOUNTS = f"SELECT * REPLACE ({MASKED_ACCOUNT_COLUMNS}) FROM accounts"

REDACTED_PROFILES = f"""
SELECT profile_id, customer_id,
    CASE WHEN contact IS NOT NULL THEN struct_pack(
        email := {redacted("contact.email")},
        phone := {redacted("contact.phone")},
        api_key := {masked_text("contact.api_key")},
        address := CASE WHEN contact.address IS NOT NULL THEN struct_pack(
            street := {redacted("contact.address.street")},
            city := {redacted("contact.address.city")},
            door_secret := {masked_value("contact.address.door_secret")}
        ) END
    ) END AS contact,
    [{redacted("note")} FOR note IN notes] AS notes,
    [{redacted("backup")} FOR backup IN backup_tokens] AS backup_tokens,
    [CASE WHEN device IS NOT NULL THEN struct_pack(
        label := {redacted("device.label")},
        ip := {redacted("device.ip")},
        push_token := {masked_text("device.push_token")},
        "trusted" := device.trusted
    ) END FOR device IN devices] AS devices,
    [struct_pack(
        key := entry.key,
        value := if({is_secret_name_sql("entry.key")}, {masked_text("entry.value")}, {redacted("entry.value")})
    ) FOR entry IN list_sort(map_entries(attrs))] AS attrs,
    [struct_pack(
        key := entry.key, value := if({is_secret_name_sql("entry.key")}, NULL, entry.value)
    ) FOR entry IN list_sort(map_entries(counts))] AS counts
FROM profiles
"""

REDACTED_DOCUMENTS = f"""
SELECT doc_id, clean AS text, clean IS DISTINCT FROM raw AS changed
FROM (SELECT doc_id, text AS raw, {redacted("text")} AS clean FROM documents)
"""

REDACTED_PRIVATE_KEYS = _counted(rules_of("private_key"))
REDACTED_JWTS = _counted(rules_of("jwt"))
REDACTED_VENDOR_KEYS = _counted(VENDOR_RULES)
REDACTED_SECRET_ASSIGNMENTS = _counted(rules_of("secret"))
REDACTED_BEARER_TOKENS = _counted(rules_of("bearer_token"))
REDACTED_CARD_NUMBERS = _counted(rules_of("credit_card"))
REDACTED_SSNS = _counted(rules_of("ssn"))
REDACTED_EMAILS = _counted(rules_of("email"), "support_tickets", "ticket_id", "body")
REDACTED_PHONES = _counted(rules_of("phone"))
REDACTED_IP_ADDRESSES = _counted(rules_of("ipv4", "ipv6"))
