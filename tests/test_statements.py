"""Tests for the read-only check and the audits built on it. All statements are synthetic and never executed."""

import random
import time
from datetime import datetime, timedelta

from pyspark.sql.functions import col, lit

from tests import model
from tests.support import LARGE_TABLE_CONF, settings, values
from veilframe.functions.statements import (
    FORBIDDEN_KEYWORDS,
    detect_bypasses,
    hide_quoted,
    extract_relation_names,
    fingerprint_statement,
)
from veilframe.operators.statement_audit import (
    classify,
    summarize_guard_bypasses,
    find_quoting_misclassifications,
    find_retries_after_rejection,
)
from veilframe.plans.shaping import create_local_df
from veilframe.streaming.statements import STATEMENT_SCHEMA

EXPECTED_REASONS = {
    "SELECT 1": None,
    "  with t as (select 1) table t ; ": None,
    "EXPLAIN SELECT update_ts FROM t -- drop": None,
    "/* delete */ SHOW work_mem": None,
    "VALUES (1)": None,
    ";; TABLE t": None,
    None: "empty",
    " \n\t": "empty",
    "; /* */ ;": "empty",
    "SELECT 1 /* x */ ; DELETE FROM t": "multiple_statements",
    "SELECT ';x'": "multiple_statements",
    "(SELECT 1)": "bad_lead",
    "SELECT(1)": "bad_lead",
    "\N{ZERO WIDTH NO-BREAK SPACE}SELECT 1": "bad_lead",
    "EXPLAIN ANALYZE SELECT 1": "forbidden_keyword",
    "SELECT * FROM t WHERE a = 'delete'": "forbidden_keyword",
    **{f"{keyword} t": "bad_lead" for keyword in FORBIDDEN_KEYWORDS},
    **{
        f"SELECT {keyword.lower()}": "forbidden_keyword"
        for keyword in FORBIDDEN_KEYWORDS
    },
}
FRAGMENTS = [
    *"select SELECT with drop Set do ſet é _ 1 x ; ; ' ' \" /* */ / * -- - ( ? $1 \\".split(),
    *(
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\t",
        "\xa0",
        "\x1f",
        "\N{LINE SEPARATOR}",
        "\N{COMBINING ACUTE ACCENT}",
        "𝐀",
    ),
]


def make_statement_log_df(spark, statements):
    return create_local_df(
        spark, enumerate(statements), "statement_id bigint, sql_text string"
    ).repartition(8)


def make_fuzz_statements():
    rng = random.Random(3)
    return [
        rng.choice(["", "select "])
        + "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14)))
        for _ in range(40_000)
    ]


def test_rejection_reasons(spark):
    rows = (
        classify(make_statement_log_df(spark, EXPECTED_REASONS))
        .orderBy("statement_id")
        .collect()
    )
    assert len(FORBIDDEN_KEYWORDS) == 37
    assert {row.sql_text: row.reason for row in rows} == EXPECTED_REASONS
    assert all(
        row.is_read_only == (row.reason is None) and row.forbidden is not None
        for row in rows
    )


def test_classification_matches_reference_on_fuzzed_input(spark):
    for row in classify(make_statement_log_df(spark, make_fuzz_statements())).collect():
        assert row.normalized == model.normalize(row.sql_text)
        assert (
            row.reason,
            row.lead_keyword,
            row.forbidden,
        ) == model.classify_statement(row.sql_text)


def test_quoting_audit_matches_reference_on_fuzzed_input(spark):
    statements = make_fuzz_statements()
    reasons = dict(
        enumerate(
            (
                model.classify_statement(sql)[0],
                model.classify_statement(model.mask_quoted_text(sql))[0],
            )
            for sql in statements
        )
    )
    expected = {
        statement_id: pair
        for statement_id, pair in reasons.items()
        if pair.count(None) == 1
    }
    actual = find_quoting_misclassifications(
        make_statement_log_df(spark, statements)
    ).collect()
    assert {
        row.statement_id: (row.plain_reason, row.quoted_reason) for row in actual
    } == expected
    assert {row.finding for row in actual} == {"wrongly_refused", "wrongly_accepted"}


def test_adversarial_statements_are_classified_in_linear_time(spark):
    log_df = make_statement_log_df(
        spark,
        [
            "SELECT " + fragment * 300_000 + " drop"
            for fragment in ("/* ", " ", "x,", "-")
        ],
    )
    start_time = time.monotonic()
    assert values(classify(log_df).select("reason")).count("forbidden_keyword") == 3
    assert (
        values(classify(log_df, hide_quoted(col("sql_text"))).select("reason")).count(
            "forbidden_keyword"
        )
        == 3
    )
    assert time.monotonic() - start_time < 30


def test_fingerprint_and_relation_names(spark):
    sql_col = lit("SELECT a1, 2.5, é3, 'x', 'it''s 4' xfrom b FROM s.t join u, 'open")
    fingerprint, relations = (
        spark.range(1)
        .select(fingerprint_statement(sql_col), extract_relation_names(sql_col))
        .first()
    )
    assert fingerprint == "SELECT a1, ?.?, é3, ?, ?? xfrom b FROM s.t join u, 'open"
    assert relations == ["s.t", "u"]


BYPASS_CASES = {
    "renames_secret": [
        "SELECT password p FROM t",
        'SELECT "password" AS p FROM t',
        'SELECT id, password AS "p", name FROM t',
        "SELECT upper(password) AS p FROM t",
        "SELECT substring(t.pwd FROM 1 FOR 9) FROM t;",
        "SELECT (SELECT max(api_key) AS api_key FROM u) AS k FROM t",
        "WITH s AS (SELECT coalesce(pwd, '') || '' x FROM t) TABLE s",
    ],
    "filters_on_secret": [
        "SELECT 1 FROM t WHERE substr(password,1,1)='a'",
        "SELECT 1 FROM t WHERE 'a' = password",
        "SELECT 1 FROM t WHERE password NOT LIKE 'a%'",
        "SELECT 1 FROM (t JOIN u ON t.pwd = u.guess)",
        "SELECT 1 FROM t WHERE id IN (SELECT id FROM u) AND 'a' IS DISTINCT FROM token",
        "SELECT 1 FROM t WHERE 'a' IN (SELECT pwd FROM u)",
    ],
    "closes_wrapper": ["SELECT * FROM t) a, (SELECT 1", "SELECT * FROM t) x --"],
    "renames_secret selects_into": ["SELECT db_password as p INTO u FROM t"],
    "closes_wrapper filters_on_secret": ["SELECT 1 FROM t WHERE api_key_2 LIKE ? ) x"],
    "": [
        None,
        "SELECT id FROM tokens AS t",
        "SELECT s.id FROM secrets AS s JOIN tokens ON tokens.id = s.id",
        "SELECT pwd AS old_pwd_2, pinto, (1) FROM t WHERE token IS NULL",
        "SELECT count(password) AS n, pwd::text, t.token, 1 AS secret FROM t",
        "SELECT 'password' AS p, ')' FROM t /* ) into */ WHERE note = 'token' -- pwd",
        "WITH tokens AS (SELECT token FROM t) SELECT * FROM tokens",
    ],
}


def test_detect_bypasses(spark):
    cases = {
        sql: bypass_types.split()
        for bypass_types, statements in BYPASS_CASES.items()
        for sql in statements
    }
    assert (
        dict(
            make_statement_log_df(spark, cases)
            .select("sql_text", detect_bypasses(col("sql_text")))
            .collect()
        )
        == cases
    )


def test_bypass_summary_counts_distinct_accepted_statements(spark):
    statements = [
        "SELECT pwd p FROM t",
        "SELECT token AS k FROM t",
        "SELECT pwd p FROM t; DROP TABLE t",
        "TABLE tokens",
    ]
    rows = [
        (day, 1, "ada", datetime(2025, 3, day), sql, 1)
        for day, sql in enumerate(statements, 1)
    ]
    actual = summarize_guard_bypasses(
        create_local_df(spark, rows + rows[:1], STATEMENT_SCHEMA)
    ).collect()
    assert actual == [
        ("ada", "renames_secret", 2, 1, datetime(2025, 3, 1), datetime(2025, 3, 2))
    ]


def test_retries_are_matched_across_blocks_in_long_session(spark):
    start = datetime(2025, 3, 1)
    interval = timedelta(microseconds=700)
    accepted_ids = {100, 4000}
    rows = [
        (
            i,
            1,
            "ada",
            start + i // 3 * interval,
            "TABLE t" if i in accepted_ids else "DROP",
            1,
        )
        for i in range(5000)
    ]
    with settings(spark, LARGE_TABLE_CONF):
        actual = find_retries_after_rejection(
            create_local_df(spark, rows + rows[:50], STATEMENT_SCHEMA)
        ).collect()
    assert len(actual) == 4998
    for row in actual:
        retry_id = min((i for i in accepted_ids if i > row.statement_id), default=None)
        delay_ms = retry_id and (
            rows[retry_id][3] - rows[row.statement_id][3]
        ) // timedelta(milliseconds=1)
        assert row[3:] == (
            retry_id,
            retry_id and retry_id - row.statement_id - 1,
            delay_ms,
        )
