"""Tests for audits on small inputs with hand-computed results. All names, keys and addresses are synthetic."""

import hashlib
import random
import re
from datetime import datetime
from decimal import Decimal

import pytest

from tests import model
from tests.support import stored
from veilframe import redact_table
from veilframe.jobs import delivery, user_queries
from veilframe.jobs.inputs import CUSTOMER_FIELDS
from veilframe.operators import exposure, keys, leaks, rule_audit
from veilframe.operators.known_values import redact_known_values
from veilframe.operators.reconciliation import reconcile
from veilframe.plans.shaping import create_local_df

BILLING_KEY = "sk_test_" + "a" * 20
CLOUD_KEY = "AKIA" + "A" * 16
MON, TUE, WED = (datetime(2025, 3, day) for day in (3, 4, 5))
LOG_SCHEMA = "log_id long, logged_at timestamp_ntz, customer_id long, message string"


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def test_leaked_credentials(spark):
    schema = "id long, at timestamp_ntz, text string"
    logs = create_local_df(
        spark, [(1, TUE, f"{BILLING_KEY} {BILLING_KEY}")] * 2 + [(2, WED, None)], schema
    )
    tickets = create_local_df(spark, [(1, MON, f"{CLOUD_KEY}, {BILLING_KEY}")], schema)
    actual = {
        row.kind: tuple(row)
        for row in leaks.find_leaked_credentials(
            {"logs": logs, "tickets": tickets}
        ).collect()
    }
    billing_hash, cloud_hash = (
        hashlib.sha256(key.encode()).hexdigest() for key in (BILLING_KEY, CLOUD_KEY)
    )
    assert actual == {
        "stripe_key": (billing_hash, "stripe_key", 3, ["logs", "tickets"], MON, TUE),
        "aws_access_key": (cloud_hash, "aws_access_key", 1, ["tickets"], MON, MON),
    }


def test_leaked_key_owners(spark):
    log_rows = [(1, MON, 7, BILLING_KEY)] * 2 + [
        (2, TUE, 8, f"{BILLING_KEY} {BILLING_KEY}"),
        (3, WED, None, BILLING_KEY),
    ]
    log_rows.append((4, WED, 9, BILLING_KEY + "longer"))
    owners = create_local_df(
        spark,
        [(7, BILLING_KEY), (6, BILLING_KEY), (8, None), (9, "n/a")],
        "id long, key string",
    )
    result_df = leaks.find_leaked_key_owners(
        create_local_df(spark, log_rows, LOG_SCHEMA), owners, "stripe_key"
    )
    assert collect_sorted_rows(result_df) == [(6, 3, 3, MON, WED), (7, 3, 2, MON, WED)]


def test_residual_leaks(spark):
    customers = [(7, " Ada Byron ", "ada@example.org"), (8, "Bo", None)]
    log_rows = [(1, MON, 7, "Ada Byron <ada@example.org>")] * 2
    log_rows += [(2, MON, 7, "pwd=Ada Byron"), (3, MON, 8, "Bo, Ada Byron")]
    customers_df = create_local_df(
        spark, customers, "customer_id long, name string, email string"
    )
    result_df = leaks.measure_residual_leaks(
        create_local_df(spark, log_rows, LOG_SCHEMA), customers_df, ["name", "email"]
    )
    assert collect_sorted_rows(result_df) == [
        ("email", 1, 0, 0, 0.0),
        ("name", 2, 2, 1, 1.0),
    ]


def test_exposure_by_owner(spark):
    log_rows = [(1, MON, 7, "a@b.co c@d.co")] * 2
    log_rows += [
        (2, MON, 7, "[REDACTED:jwt]"),
        (3, MON, 8, "fine"),
        (4, MON, 9, "a@b.co"),
    ]
    sources = {
        name: exposure.TextSource(
            create_local_df(spark, rows, LOG_SCHEMA), "log_id", "message"
        )
        for name, rows in {
            "logs": log_rows,
            "tickets": [(1, MON, 7, "10.0.0.1")],
        }.items()
    }
    result_df = exposure.exposure_by_owner(
        create_local_df(spark, [[7], [8]], "customer_id long"), sources
    )
    assert collect_sorted_rows(result_df) == [
        (7, 2, 1, ["email", "ipv4", "jwt"]),
        (8, 0, 0, []),
    ]


def test_exposure_by_path(spark):
    df = spark.sql(
        """SELECT array('a@b.co c@d.co', 'fine', NULL) AS notes, map('pwd', 'x', 'a@b.co', 'fine') AS attrs,
        array(named_struct('ip', '10.0.0.1')) AS devices"""
    )
    assert collect_sorted_rows(exposure.exposure_by_path({"t": df})) == [
        ("t", "attrs{}", "secret", 1, 1, 0.5),
        ("t", "devices[].ip", "ipv4", 1, 1, 1.0),
        ("t", "notes[]", "email", 2, 1, 0.5),
    ]


def test_rule_shadowing(spark):
    texts = create_local_df(
        spark,
        [[f"api_key={BILLING_KEY}"], ["pwd=a@b.co x@y.co z@y.co"], [None]],
        "text string",
    )
    counts = collect_sorted_rows(rule_audit.measure_rule_shadowing(texts, "text"))
    assert [row[0] for row in counts] == list(range(1, 20))
    expected_matches = [
        (5, "stripe_key", 1, 1, 1),
        (11, "secret", 2, 2, 2),
        (15, "email", 3, 2, 1),
    ]
    assert [row for row in counts if any(row[2:])] == expected_matches


def test_label_agreement(spark):
    rows = [
        ("a@b.co", "c@d.co", 1),
        (None, "a@b.co", 0),
        ("10.0.0.1", None, 1),
        ("fine", "", 1),
        ("a@b.co", "", None),
    ]
    tickets = create_local_df(spark, rows, "subject string, body string, label int")
    metrics = {
        row[0]: row[1:]
        for row in rule_audit.evaluate_against_labels(
            tickets, ["subject", "body"], "label"
        ).collect()
    }
    assert (metrics["email"], metrics["any"]) == (
        (1, 1, 2, 1 / 2, 1 / 3),
        (2, 1, 1, 2 / 3, 2 / 3),
    )
    assert (metrics["jwt"], len(metrics)) == ((0, 0, 3, None, 0.0), 19)


def test_key_violations(spark):
    rows = [(1, 7, "paid")] * 3 + [(2, 7, "paid"), (2, 99, "failed")]
    rows += [(3, 99, "paid"), (4, None, "paid"), (5, 7, "paid")]
    parents = {
        "orphan": keys.ForeignKeyTarget(
            ["owner"], create_local_df(spark, [[7], [7]], "id long"), ["id"]
        )
    }
    result_df = keys.find_key_violations(
        create_local_df(spark, rows, "id long, owner long, status string"),
        ["id"],
        parents,
    )
    assert collect_sorted_rows(result_df) == [
        (1, 3, 1, False),
        (2, 2, 2, True),
        (3, 1, 1, True),
    ]


def test_large_payments_of_customers_without_tickets(spark, tmp_path):
    payments = {
        (7, "EUR"): [1, 5, 9, None],
        (7, "eur"): [50],
        (8, "EUR"): [1, 90],
        (None, "EUR"): [1, 80],
    }
    rows = [
        (amount, owner, amount and Decimal(amount), currency)
        for (owner, currency), amounts in payments.items()
        for amount in amounts
    ]
    rows = [(*row, "a@b.co") for row in [*rows, rows[2]]]
    schema = "payment_id long, customer_id long, amount decimal(12,2), currency string, email string"
    create_local_df(spark, rows, schema).write.parquet(f"{tmp_path}/payments.parquet")
    create_local_df(spark, [[8], [None]], "customer_id long").write.parquet(
        f"{tmp_path}/support_tickets.parquet"
    )
    assert (
        collect_sorted_rows(user_queries.capped_subquery(spark, str(tmp_path)))
        == [(9, 7, 9, "EUR", "[REDACTED:email]")] * 2
    )


def reference_scrub(text, known_values):
    if (text := model.redact(text)) is None:
        return None, 0
    chars, known_values = list(text), [
        value.strip(" ") for value in filter(None, known_values)
    ]
    for value in (value for value in known_values if len(value) >= 6 and value in text):
        for start in (
            start for start in range(len(text)) if text.startswith(value, start)
        ):
            chars[start : start + len(value)] = "\uffff" * len(value)
    return re.subn("\uffff+", "[REDACTED:known]", "".join(chars))


def test_redacts_overlapping_adjacent_and_regex_like_known_values(spark):
    rng = random.Random(1)
    fragments = ["aaa", "aba", " ", "🙁🙁", ".*", "\\E(", "\n", "a@b.co"]

    def random_string(max_fragments):
        return "".join(
            rng.choices(
                fragments, [9, 5, 1, 3, 1, 1, 1, 1], k=rng.randint(0, max_fragments)
            )
        )

    owners = {owner: (random_string(3), random_string(4)) for owner in range(300)} | {
        300: ("ACTED:e", None),
        301: ("aaaaaa", ""),
    }
    texts = [(rng.choice([None, 999, *owners]), random_string(40)) for _ in range(3000)]
    texts += [(300, "a@b.co"), (300, None), (301, "a" * 200_000)]
    texts_df = create_local_df(
        spark,
        [(key, *row) for key, row in enumerate(texts)],
        "key int, owner int, text string",
    )
    owners_df = create_local_df(
        spark,
        [(owner, *values) for owner, values in owners.items()],
        "owner int, a string, b string",
    )
    expected = [
        (key, *reference_scrub(text, owners.get(owner, ())))
        for key, (owner, text) in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(
            redact_known_values(texts_df, owners_df, "owner", ["a", "b"])
        )
        == expected
    )
    assert (
        expected[-3][1:] == ("[RED[REDACTED:known]mail]", 1)
        and sum(row[2] > 1 for row in expected) > 100
    )


def test_scrubs_known_values_from_logs_and_tickets(spark, any_tables):
    known_values = {
        row["id"]: [row[name] for name in CUSTOMER_FIELDS]
        for row in stored(any_tables, "app_customers")
    }
    expected = {
        (
            table,
            row[key_column],
            *reference_scrub(
                row[text_column], known_values.get(row["customer_id"], ())
            ),
        )
        for table, key_column, text_column in [
            ("app_logs", "log_id", "message"),
            ("support_tickets", "ticket_id", "body"),
        ]
        for row in stored(any_tables, table)
    }
    assert collect_sorted_rows(
        delivery.scrub_known_values(spark, any_tables)
    ) == sorted(expected)


def test_reconciles_redacted_copy_with_source(spark):
    schema = "id int, mail string, note string, attrs map<string, int>"
    old_rows = [
        (1, "a@b.co", None, {"a": 1}),
        (2, "a@b.co", None, {"a": 1}),
        (3, None, "x", None),
        (None, "", "", None),
    ]
    new_rows = [
        (1, "c@d.co", None, {"a": 1}),
        (2, "a@b.co", "", {"a": 2}),
        (4, None, None, None),
        (None, "", "", None),
    ]
    source_df = create_local_df(spark, new_rows, schema)
    redacted_df = redact_table(create_local_df(spark, old_rows, schema))
    assert collect_sorted_rows(reconcile(source_df, redacted_df, ["id"])) == [
        (2, "stale", ["note", "attrs"]),
        (3, "lingering", []),
        (4, "missing", []),
    ]
    with pytest.raises(ValueError, match="note"):
        reconcile(source_df, redacted_df.drop("note"), ["id"])
