"""Tests for JSON payload handling. All malformed documents and secrets are synthetic."""

import json
import random
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tests import model
from tests.support import assert_same_rows, physical_plan, collect_dicts, stored, values
from veilframe import redact_json, redact_typed_json
from veilframe.functions.json_decoding import decode_iteratively
from veilframe.jobs import delivery, exposure, inspection, profiling, redaction, streams
from veilframe.operators.payloads import parse_payloads, profile_json_paths
from veilframe.operators.redaction import redact_json_column
from veilframe.operators.tool_calls import validate_calls
from veilframe.plans.shaping import create_local_df
from veilframe.streaming.tool_calls import CALL_SCHEMA

VALID_PAYLOADS = [
    '{"pwd": "x", "pwd": "", "Token": false, "secret": 0, "api_key": null, "tokens": ["a", {"to": "a@b.co"}]}',
    r'{"pwd": "x", "note": "a@b.co \"q\" \\ \n \u0000 🙁 [x]", "a@b.co": {}}',
    ' [1.50, 1e400, -0, 123456789012345678901234567890, [], true, null, "", "[", "]"] \n',
    '"a@b.co"',
    "4000000000000002",
    "null",
    "[" * 200 + '"a@b.co"' + "]" * 200,
]
INVALID_PAYLOADS = [
    None,
    "",
    " ",
    "{'to': 'a@b.co'}",
    '{"to": "a@b.co"',
    "{} x",
    "[1,]",
    "NaN",
    "01",
    '"a\nb"',
    "pwd=abcdefg",
]
JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    Decimal: "number",
    bool: "boolean",
}


def make_payloads_df(spark, payloads):
    return create_local_df(spark, enumerate(payloads), "hook_id int, payload string")


def documents(data_dir):
    decoded = {
        row["hook_id"]: model.decode(row["payload"])
        for row in stored(data_dir, "webhooks")
    }
    return {
        hook_id: document
        for hook_id, document in decoded.items()
        if document is not model.NOT_JSON
    }


def assert_redacted(row, payload):
    document = model.decode(payload)
    if document is model.NOT_JSON:
        assert (row["is_json"], row["payload"], row["text_values"]) == (
            False,
            model.redact(payload),
            None,
        )
    else:
        expected = model.redact_document(document)
        text_values = sorted(
            value for _, value in model.walk_json(expected) if isinstance(value, str)
        )
        assert (row["is_json"], model.decode(row["payload"]), row["text_values"]) == (
            True,
            expected,
            text_values,
        )


def test_strict_parsing_and_round_trip(spark):
    payloads = VALID_PAYLOADS + INVALID_PAYLOADS
    rows = collect_dicts(
        redact_json_column(make_payloads_df(spark, payloads), "payload").orderBy(
            "hook_id"
        )
    )
    assert [row["is_json"] for row in rows] == [True] * len(VALID_PAYLOADS) + [
        False
    ] * len(INVALID_PAYLOADS)
    for row, payload in zip(rows, payloads):
        assert_redacted(row, payload)


def test_pathological_documents_do_not_fail_tasks(spark):
    deeply_nested = "[" * 1_000_000 + '"a@b.co"' + "]" * 1_000_000
    payloads = [
        r'{"\ud800": "\udc00 \\ud800"}',
        "9" * 10_000,
        deeply_nested,
        "[" * 2000 + '"a@b.co"' + "]" * 2000,
    ]
    results = values(
        make_payloads_df(spark, payloads)
        .orderBy("hook_id")
        .select(redact_json(col("payload")))
    )
    assert json.loads(results[0]) == {
        "\N{REPLACEMENT CHARACTER}": "\N{REPLACEMENT CHARACTER} \\ud800"
    }
    assert results[1:] == [
        payload.replace("a@b.co", "[REDACTED:email]") for payload in payloads[1:]
    ]


def test_iterative_decoder_matches_recursive_decoder():
    def try_decode(decode, text):
        try:
            return repr(decode(text))
        except ValueError:
            return None

    rng = random.Random(1)
    decoder = json.JSONDecoder()
    tokens = [*"[[]]{},,: \n1", '"a"', '"a":', '{"b":', "null", "\f"]
    texts = (
        ["".join(rng.choices(tokens, k=rng.randint(0, 7))) for _ in range(100_000)]
        + VALID_PAYLOADS
        + INVALID_PAYLOADS[1:]
    )
    for text in texts:
        assert try_decode(lambda s: decode_iteratively(s, decoder), text) == try_decode(
            decoder.decode, text
        ), text


@pytest.fixture(scope="module")
def deep_dir(spark, empty_dir, tmp_path_factory):
    """Create a dataset with one webhook and one tool call, each with a JSON field nested 20,000 levels deep."""
    folder = tmp_path_factory.mktemp("deep")
    nested_field = (
        '"extra":' + '[{"a":' * 10_000 + '{"a@b.co":1,"pwd":"hunter2"}' + "}]" * 10_000
    )
    hook = (1, "charge", f'{{"client_secret":"hunter2",{nested_field}}}')
    call = (
        1,
        "ada",
        datetime(2025, 3, 1),
        "safe_select",
        f'{{"sql":"DROP TABLE t",{nested_field}}}',
    )
    create_local_df(
        spark, [hook], "hook_id long, topic string, payload string"
    ).write.parquet(f"{folder}/webhooks.parquet")
    create_local_df(spark, [call], CALL_SCHEMA).write.parquet(
        f"{folder}/tool_calls.parquet"
    )
    for name in set(delivery.APPLICATION_TABLES) - {"webhooks"}:
        (folder / f"{name}.parquet").symlink_to(f"{empty_dir}/{name}.parquet")
    return str(folder)


def test_deeply_nested_secrets_are_redacted(spark, deep_dir, tmp_path):
    masked = stored(deep_dir, "webhooks")[0]["payload"].replace(
        "hunter2", model.SECRET_MARKER
    )
    assert redaction.redact_json_documents(spark, deep_dir).select(
        "is_json", "payload"
    ).collect() == [(True, masked)]
    delivery.publish_redacted_database(spark, deep_dir, str(tmp_path))
    assert stored(tmp_path, "webhooks")[0]["payload"] == masked
    charge = delivery.ingest_charge_webhooks(spark, deep_dir).first()
    assert (charge.outcome, charge.client_secret) == ("loaded", model.SECRET_MARKER)
    assert exposure.unredacted_key_audit(spark, deep_dir).collect() == [
        ("webhooks", 1, 1, ["[REDACTED:email]"])
    ]


def test_nesting_depth_does_not_affect_tool_call_validation(spark, deep_dir):
    for job in (inspection.validate_tool_calls, streams.stream_tool_calls):
        assert values(job(spark, deep_dir).select("outcome")) == ["rejected"]


def test_path_profile_includes_all_deeply_nested_paths(spark):
    profile_df = profile_json_paths(
        make_payloads_df(spark, ["[" * 10_500 + "1" + "]" * 10_500]), "payload"
    )
    assert profile_df.selectExpr(
        "count(*)", "max(length(path))", "sum(payloads)"
    ).first() == (10_501, 21_001, 10_501)


def test_typed_json_is_redacted_without_python_udf(spark):
    cases = {
        '{"pin_secret": 12, "payer": {"email": "a@b.co"}, "other": "x"}': (
            '{"pin_secret":"[REDACTED:secret]","payer":{"email":"[REDACTED:email]"}}'
        ),
        '{"payer": null}': "{}",
        '{"payer": ["a@b.co"]}': '{"payer": ["[REDACTED:email]"]}',
        "{'payer': {'email': 'a@b.co'}}": "{'payer': {'email': '[REDACTED:email]'}}",
        '{"payer": [], "pin_secret": 12}': "[REDACTED:secret]",
        "": "",
        None: None,
    }
    schema = StructType.fromDDL("pin_secret int, payer struct<email: string>")
    df = (
        make_payloads_df(spark, cases)
        .repartition(2)
        .select("payload", redact_typed_json(col("payload"), schema))
    )
    assert dict(df.collect()) == cases
    assert "Python" not in physical_plan(df)


def test_webhook_redaction(spark, any_tables):
    source = stored(any_tables, "webhooks")
    payloads = {row["hook_id"]: row["payload"] for row in source}
    rows = collect_dicts(redaction.redact_json_documents(spark, any_tables))
    assert Counter(row["hook_id"] for row in rows) == Counter(
        row["hook_id"] for row in source
    )
    for row in rows:
        assert_redacted(row, payloads[row["hook_id"]])


def test_path_profile(spark, any_tables):
    def format_path(path):
        return "$" + "".join(
            "[]" if segment is None else f".{model.redact(segment)}" for segment in path
        )

    occurrences, payload_counts = Counter(), Counter()
    for doc in documents(any_tables).values():
        typed_paths = [
            (format_path(path), JSON_TYPE_NAMES.get(type(v), "null"))
            for path, v in model.walk_json(doc)
        ]
        occurrences.update(typed_paths)
        payload_counts.update(set(typed_paths))
    actual = profiling.json_path_profile(spark, any_tables).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (*key, occurrences[key], payload_counts[key]) for key in payload_counts
    )


def test_colliding_paths_count_payload_once(spark):
    df = profile_json_paths(
        make_payloads_df(
            spark, ['{"a@b.co": 1, "c@d.co": 2, "x.y": 3, "x": {"y": 4}}']
        ),
        "payload",
    )
    counts = {row.path: (row.occurrences, row.payloads) for row in df.collect()}
    assert counts == {
        "$": (1, 1),
        "$.[REDACTED:email]": (2, 1),
        "$.x": (1, 1),
        "$.x.y": (2, 1),
    }


def test_audit_finds_sensitive_map_and_json_keys(spark, any_tables):
    keys_by_row = {
        ("profiles", row["profile_id"]): {
            key for key, _ in (row["attrs"] or []) + (row["counts"] or [])
        }
        for row in stored(any_tables, "profiles")
    } | {
        ("webhooks", hook_id): {
            segment for path, _ in model.walk_json(document) for segment in path
        }
        for hook_id, document in documents(any_tables).items()
    }
    leaks = {
        row_id: [model.redact(k) for k in keys if model.redact(k) != k]
        for row_id, keys in keys_by_row.items()
    }
    expected = [
        (*row_id, len(redacted), sorted(set(redacted)))
        for row_id, redacted in leaks.items()
        if redacted
    ]
    assert sorted(
        map(tuple, exposure.unredacted_key_audit(spark, any_tables).collect())
    ) == sorted(expected)


def expected_charge(payload):
    document = model.decode(payload)
    columns = [
        "ref",
        "amount_cents",
        "currency",
        "client_secret",
        "payer_name",
        "payer_email",
        "payer_card",
    ]
    if not isinstance(document, dict):
        return {"outcome": "malformed", **dict.fromkeys(columns)}
    payer = document.get("payer")
    row = {name: document.get(name) for name in columns[:4]}
    row |= {
        name: payer.get(name[6:]) if isinstance(payer, dict) else None
        for name in columns[4:]
    }
    types_match = all(
        type(value) in (type(None), int if name == "amount_cents" else str)
        for name, value in row.items()
    )
    if not (
        types_match
        and isinstance(payer, dict | None)
        and -(2**63) <= (row["amount_cents"] or 0) < 2**63
    ):
        return {"outcome": "wrong_type", **dict.fromkeys(columns)}
    return {"outcome": "loaded", **model.redact_document(row)}


def test_charge_ingestion(spark, any_tables):
    charges = {
        row["hook_id"]: row["payload"]
        for row in stored(any_tables, "webhooks")
        if row["topic"] == "charge"
    }
    expected = [
        {"hook_id": hook_id, **expected_charge(payload)}
        for hook_id, payload in charges.items()
    ]
    assert_same_rows(
        collect_dicts(delivery.ingest_charge_webhooks(spark, any_tables)), expected
    )


def test_parse_payloads_enforces_schema_types(spark):
    amounts = [
        "1.0",
        "1e2",
        '"1"',
        "true",
        str(2**63),
        str(2**63 - 1),
        str(-(2**63)),
        "-0",
        "null",
        "[1]",
    ]
    payloads = (
        [f'{{"amount_cents": {amount}}}' for amount in amounts]
        + VALID_PAYLOADS
        + INVALID_PAYLOADS
    )
    payloads += [
        '{"payer": []}',
        '{"payer": {"card": 4}}',
        '{"REF": 1, "ref": 1, "ref": "a", "client_secret": ""}',
    ]
    parsed_df = parse_payloads(
        make_payloads_df(spark, payloads),
        "payload",
        StructType.fromDDL(delivery.CHARGE_SCHEMA),
    )
    expected = [
        {"hook_id": hook_id, **expected_charge(payload)}
        for hook_id, payload in enumerate(payloads)
    ]
    assert_same_rows(collect_dicts(parsed_df.drop("payload")), expected)
    with pytest.raises(TypeError):
        parse_payloads(
            make_payloads_df(spark, []),
            "payload",
            StructType.fromDDL("items array<int>"),
        )


def test_tool_call_validation_matches_reference_model(spark, any_tables):
    calls = stored(any_tables, "tool_calls")
    expected = [
        (call["call_id"], *model.validate_call(call["tool"], call["arguments"]))
        for call in calls
    ]
    assert sorted(
        map(tuple, inspection.validate_tool_calls(spark, any_tables).collect())
    ) == sorted(expected)


def test_tool_call_validation_edge_cases(spark):
    cases = {
        '{"table": "t", "limit": 0}': ("accepted", "public", 0),
        '{"table": "é.t", "limit": ' + "9" * 50 + "}": ("accepted", "é", 100),
        '{"table": 1, "table": "."}': ("accepted", "", 10),
        '{"table": "t", "limit": -0}': ("bad_arguments", None, None),
        '{"table": "t", "limit": 1e1}': ("bad_arguments", None, None),
        '{"table": "t", "limit": "5"}': ("bad_arguments", None, None),
        '{"table": "t", "limit": null}': ("bad_arguments", None, None),
        '{"table": "t", "limit": [1]}': ("bad_arguments", None, None),
        '{"table": "t"} x': ("bad_arguments", None, None),
        r'{"table": "t\n"}': ("invalid_identifier", None, None),
        '{"table": "a.b.c"}': ("invalid_identifier", None, None),
    }
    calls = [
        (call_id, "sample_rows", arguments) for call_id, arguments in enumerate(cases)
    ]
    outcomes_df = validate_calls(
        create_local_df(spark, calls, "id int, tool string, arguments string")
    ).orderBy("id")
    assert [
        (row.outcome, row.schema_name, row.row_limit) for row in outcomes_df.collect()
    ] == list(cases.values())
