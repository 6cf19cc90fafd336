"""Tests for redaction by column name and type. All secrets and email addresses are synthetic."""

import json
from datetime import date

import pytest

from tests.support import collect_dicts, settings
from veilframe import mask_secret_columns, redact_if, redact_table
from veilframe.operators.redaction import is_enabled, redacted_cells
from veilframe.sources.json_lines import to_json_rows

MASK = "[REDACTED:secret]"
EMAIL = "[REDACTED:email]"


def redacted(spark, select_list, **options):
    return json.loads(
        to_json_rows(
            redact_table(spark.sql(f"SELECT {select_list}"), **options)
        ).first()[0]
    )


@pytest.mark.parametrize("switch", ["on", "ON", "true", "True", "1", "yes", True])
def test_flag_enables_redaction(switch):
    assert is_enabled(switch)


@pytest.mark.parametrize(
    "switch", ["off", "false", "0", "no", "", " on", "anything", None, False]
)
def test_redact_if_is_noop_when_disabled(spark, switch):
    df = spark.sql("SELECT 'a@b.co' AS email")
    assert redact_if(df, switch) is df
    assert redact_if(df) is df


def test_secret_column_masking_by_data_type(spark):
    df = spark.sql(
        """SELECT 0 AS token_count, false AS hasPassword, 1.5D AS credential_score, 12.0 AS secret_pin,
            X'' AS `private-key`, DATE '2025-03-01' AS token_issued, '' AS pwd, ' ' AS passwd,
            CAST(NULL AS INT) AS apikey, 'a@b.co' AS login, 'x' AS `api key`, 'x' AS sort_key"""
    )
    masked_df = mask_secret_columns(df)
    assert tuple(masked_df.first()) == (
        *[MASK] * 5,
        date(2025, 3, 1),
        "",
        MASK,
        None,
        "a@b.co",
        "x",
        "x",
    )
    assert mask_secret_columns(masked_df).first() == masked_df.first()


def test_redaction_preserves_nested_structure(spark):
    row = redacted(
        spark,
        """named_struct(
            'mail', 'a@b.co', 'door', named_struct('secret', 7), 'gone', CAST(NULL AS STRUCT<pwd: STRING>)
        ) AS contact,
        array('plain', 'a@b.co', NULL) AS tokens,
        array(array(named_struct('token', true, 'n', 1), NULL), array()) AS devices,
        map('a@b.co', 'a@b.co', 'PWD', 'x', 'token', '') AS attrs,
        map('tokens', 3, 'views', 4) AS counts,
        map('secret', array('plain', 'a@b.co')) AS lists,
        map(1, 'a@b.co') AS numbered""",
    )
    assert row == {
        "contact": {"mail": EMAIL, "door": {"secret": MASK}, "gone": None},
        "tokens": ["plain", EMAIL, None],
        "devices": [[{"token": MASK, "n": 1}, None], []],
        "attrs": {"a@b.co": EMAIL, "PWD": MASK, "token": ""},
        "counts": {"tokens": None, "views": 4},
        "lists": {"secret": ["plain", EMAIL]},
        "numbered": {"1": EMAIL},
    }


def test_variants_are_redacted_as_json(spark):
    row = redacted(
        spark,
        """parse_json('{"pwd": 1, "to": ["a@b.co"]}') AS body, parse_json('12') AS token,
        array(parse_json('"a@b.co"')) AS items, CAST(NULL AS VARIANT) AS nothing""",
    )
    assert row == {
        "body": {"pwd": MASK, "to": [EMAIL]},
        "token": MASK,
        "items": [EMAIL],
        "nothing": None,
    }


def test_redaction_preserves_nested_variant_types(spark):
    select_list = """array(named_struct('at', DATE '2025-03-01', 'v', parse_json('"a@b.co"'),
            'pwd', parse_json('1')), NULL) AS a,
        map('token', parse_json('5'), 'to', parse_json('["a@b.co", null]'), 'none', NULL) AS m,
        map(1, array(parse_json('null'))) AS numbered, CAST(NULL AS ARRAY<VARIANT>) AS nothing"""
    assert (
        redact_table(spark.sql(f"SELECT {select_list}")).dtypes
        == spark.sql(f"SELECT {select_list}").dtypes
    )
    assert redacted(spark, select_list) == {
        "a": [{"at": "2025-03-01", "v": EMAIL, "pwd": MASK}, None],
        "m": {"token": MASK, "to": [EMAIL, None], "none": None},
        "numbered": {"1": [None]},
        "nothing": None,
    }


def test_redaction_rules_ignore_collation(spark):
    key = "akia" + "a" * 16
    row = redacted(
        spark,
        f"'a@b.co {key}' COLLATE UTF8_LCASE AS one, 'a@b.co' COLLATE UNICODE_CI AS two",
    )
    assert row == {"one": f"{EMAIL} {key}", "two": EMAIL}


def test_redacts_char_varchar_and_maps_with_collated_keys(spark):
    select_list = """CAST('a@b.co' AS VARCHAR(6)) AS mail, CAST('x' AS CHAR(1)) AS pwd,
        map('token' COLLATE UNICODE_CI, 'x') AS attrs"""
    with settings(spark, {"spark.sql.preserveCharVarcharTypeInfo": "true"}):
        assert redacted(spark, select_list) == {
            "mail": EMAIL,
            "pwd": MASK,
            "attrs": {"token": MASK},
        }


def test_special_character_and_duplicate_column_names(spark):
    df = spark.sql(
        "SELECT 'a@b.co' AS x, 'kept' AS x, 'p' AS `a.``pwd`, named_struct('y', 'a@b.co', 'Y', 'z') AS s"
    )
    redacted_df = redact_table(df)
    assert redacted_df.columns == df.columns
    assert tuple(redacted_df.first()) == (EMAIL, "kept", MASK, (EMAIL, "z"))


def test_json_columns(spark):
    row = redacted(
        spark,
        """'{"pwd": "x"}' AS body, '{"a": 1}' AS token""",
        json_columns=["body", "token"],
    )
    assert (json.loads(row["body"]), row["token"]) == ({"pwd": MASK}, MASK)
    with pytest.raises(ValueError, match="bdoy"):
        redacted(spark, "'{}' AS body", json_columns=["bdoy"])


def test_redacted_cells_is_empty_without_string_columns(spark):
    assert collect_dicts(redacted_cells(spark.range(3))) == []
