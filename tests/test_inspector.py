"""Tests for the inspection tools. All malicious statements and secrets are synthetic."""

import json
import time
import traceback
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.support import assert_same_rows, collect_dicts, run_sql, stored, values
from veilframe import (
    ForeignKey,
    Inspector,
    NotAQuery,
    ParquetFolder,
    SparkCatalog,
    StatementFailed,
    UnsafeStatement,
)
from veilframe.functions.names import InvalidTableName
from veilframe.jobs import (
    delivery_sql,
    inspection,
    profiling_sql,
    redaction_sql,
    user_queries,
)
from veilframe.sources.databases import UnknownTable
from veilframe.sources.json_lines import to_json_rows
from veilframe.sources.replacement import CURRENT_PARTITION

MASK = "[REDACTED:secret]"
EMAIL = "[REDACTED:email]"


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("database")
    df = spark.range(0, 250, 1, 4).selectExpr(
        "id", "concat('p', id, '@example.org') AS email", "'hunter' AS pwd"
    )
    df.write.parquet(f"{folder}/people.parquet")
    spark.sql("""SELECT '{"pwd": "x"}' AS body""").write.parquet(
        f"{folder}/tenant/hooks.parquet"
    )
    (folder / "broken.parquet").write_text("deliberately not Parquet")
    return ParquetFolder(spark, folder)


@pytest.fixture
def catalog_table(spark):
    spark.sql(
        """CREATE TABLE staff (id INT, mail VARCHAR(40) DEFAULT 'desk@example.org', pwd STRING)
        USING parquet COMMENT 'ask ada@example.org'"""
    )
    spark.sql("INSERT INTO staff VALUES (1, 'a@b.co', 'hunter'), (2, NULL, NULL)")
    yield "staff"
    spark.sql("DROP TABLE staff")


def read_export_text(spark, output_dir):
    return "".join(
        path.read_text()
        for path in sorted(Path(output_dir, CURRENT_PARTITION).glob("[!._]*"))
    )


@pytest.mark.parametrize(
    "name",
    [
        "public.a.b",
        "../people",
        "people; --",
        "people\n",
        "peo*",
        "tenant/hooks",
        "a b",
    ],
)
def test_unsafe_table_names_are_rejected(database, name):
    for method in (Inspector.scan, Inspector.sample_rows, Inspector.describe_table):
        with pytest.raises(InvalidTableName):
            method(Inspector(database), name)


@pytest.mark.parametrize("name", ["nobody", "tenant.people", "", ".people", "public."])
def test_unknown_table_raises_not_found(database, name):
    with pytest.raises(UnknownTable):
        database.table(name)


def test_scan_by_table_name(database):
    assert_same_rows(
        collect_dicts(Inspector(database).scan("people")),
        collect_dicts(database.table("public.people")),
    )
    inspector = Inspector(
        database, redact="on", json_columns={"tenant.hooks": ["body"]}
    )
    assert json.loads(inspector.scan("tenant.hooks").first().body) == {"pwd": MASK}


def test_list_tables_counts_rows_of_readable_tables(database):
    listing = Inspector(database).list_tables().collect()
    expected = [
        ("public", "broken", None, False),
        ("public", "people", 250, True),
        ("tenant", "hooks", 1, True),
    ]
    assert [row[:4] for row in listing] == expected
    assert listing[0].size == "24 bytes"
    assert values(Inspector(database).list_tables("tenant").select("table_name")) == [
        "hooks"
    ]


def test_tables_outside_allowlist_are_inaccessible(spark, database):
    inspector = Inspector(ParquetFolder(spark, database.folder, only=["tenant.hooks"]))
    assert values(inspector.list_tables().select("table_name")) == ["hooks"]
    with pytest.raises(UnknownTable):
        inspector.scan("people")
    with pytest.raises(AnalysisException):
        inspector.safe_select("TABLE people")


def test_spark_catalog(spark, catalog_table):
    inspector = Inspector(SparkCatalog(spark), redact=True)
    assert inspector.list_tables().first()[:4] == ("default", "staff", 2, True)
    spark.sql("ANALYZE TABLE staff COMPUTE STATISTICS")
    row = inspector.list_tables().first()
    assert (row.row_estimate, row.row_estimate_exact, row.table_comment) == (
        2,
        False,
        f"ask {EMAIL}",
    )
    assert tuple(inspector.list_columns("staff").collect()[1]) == (
        "mail",
        2,
        "varchar(40)",
        True,
        f"'{EMAIL}'",
        40,
    )
    assert tuple(
        inspector.safe_select("SELECT * FROM default.staff ORDER BY id").first()
    ) == (1, EMAIL, MASK)


def test_list_tables_job_writes_sorted_output(spark, data_dir, tmp_path):
    listing = collect_dicts(inspection.list_tables(spark, data_dir, str(tmp_path)))
    assert listing == sorted(
        listing, key=lambda row: (row["schema_name"], row["table_name"])
    )
    assert [
        json.loads(line) for line in read_export_text(spark, tmp_path).splitlines()
    ] == listing


def test_describe_table_job(spark, any_tables, tmp_path):
    (description,) = collect_dicts(
        inspection.describe_table(spark, any_tables, str(tmp_path))
    )
    assert json.loads(read_export_text(spark, tmp_path)) == description
    profile = [
        row
        for row in run_sql(profiling_sql.COLUMN_PROFILES, any_tables)
        if row["table_name"] == "payments"
    ]
    (key,) = [
        row
        for row in run_sql(profiling_sql.PRIMARY_KEY_CHECKS, any_tables)
        if "attempt" in row["key_columns"]
    ]
    assert (description["table_name"], description["primary_key"]) == (
        "public.payments",
        ["invoice_no", "attempt"],
    )
    for metric in ("row_count", "null_key_rows", "duplicated_keys"):
        assert description[metric] == key[metric]
    assert [tuple(entry.values()) for entry in description["column_list"]] == [
        (
            row["column_name"],
            row["data_type"],
            row["null_count"],
            row["observed_max_length"],
        )
        for row in profile
    ]
    payments = stored(any_tables, "payments")
    foreign_keys = [
        ("customer_id", "app_customers", "id"),
        ("account_id", "accounts", "account_id"),
    ]
    for entry, (column, parent, key) in zip(
        description["foreign_keys"], foreign_keys, strict=True
    ):
        ids = {None, *(row[key] for row in stored(any_tables, parent))}
        assert tuple(entry.values()) == (
            column,
            f"public.{parent}",
            key,
            sum(row[column] not in ids for row in payments),
        )
    exported = run_sql(delivery_sql.EXPORTED_PAYMENTS, any_tables)
    assert len(description["sample_rows"]) == min(3, len(payments))
    assert all(
        {**json.loads(row), "member_count": 11} in exported
        for row in description["sample_rows"]
    )


def test_describe_table_without_keys_or_with_self_referencing_key(database):
    without_keys = Inspector(database).describe_table("people", sample_size=0).first()
    assert without_keys[3:] == ([], None, None, [], [])
    with_keys = (
        Inspector(database)
        .describe_table("people", ["id"], [ForeignKey(["id"], "people", ["id"])])
        .first()
    )
    assert with_keys.foreign_keys[0].orphan_rows == 0


def test_sample_rows_job(spark, any_tables, tmp_path):
    customers_by_id = {
        row["id"]: row for row in run_sql(redaction_sql.REDACTED_CUSTOMERS, any_tables)
    }
    sample = collect_dicts(inspection.sample_rows(spark, any_tables, str(tmp_path)))
    assert (
        len({row["id"] for row in sample})
        == len(sample)
        == min(10, len(customers_by_id))
    )
    assert all(row == customers_by_id[row["id"]] for row in sample)
    assert json.loads(read_export_text(spark, tmp_path))["rows"] == sample


def test_samples_are_capped_and_uniform(database):
    inspector = Inspector(database)
    assert [
        inspector.sample_rows("people", limit).count() for limit in (0, 7, 5000)
    ] == [0, 7, 100]
    with pytest.raises(ValueError, match="negative"):
        inspector.sample_rows("nobody", -1)
    bucket_counts = Counter(
        row_id // 50
        for _ in range(10)
        for row_id in values(inspector.sample_rows("people", 100))
    )
    assert all(140 < bucket_counts[bucket] < 260 for bucket in range(5))


@pytest.mark.parametrize(
    "sql, rows",
    [
        ("SELECT * FROM people LIMIT 5000; -- done", 100),
        ("select * from PEOPLE limit 7 -- note", 7),
        ("/* ; */ TABLE public.people ;;", 100),
        (
            "WITH people AS (SELECT * FROM people WHERE id < 3) SELECT * FROM people, tenant.hooks",
            3,
        ),
        (
            "SELECT hooks.body, people.id, public.people.pwd FROM PUBLIC.People, tenant.hooks WHERE id < 4",
            4,
        ),
        ("WITH people AS (SELECT 1) SELECT * FROM public.people", 100),
        (
            "SELECT ')', a.id, b.id FROM people a JOIN people b USING (email) ORDER BY 2 /* ) */",
            100,
        ),
        ("VALUES (1), (2)", 2),
        ("SELECT * FROM people WHERE email NOT LIKE '%${jndi%' -- ${env:HOME}", 100),
        ("SELECT * FROM `public`.`people`, `tenant` . hooks WHERE id < 6", 6),
        ("SELECT /* a /* b */ ) */ 1", 1),
        ("SELECT /*+ COALESCE(1) */ 1 -- ) \\\n ) \r UNION ALL SELECT 2", 2),
        ("SELECT * FROM people a JOIN people b ON a.id = b.id WHERE a.id < 5", 5),
        ("SELECT replace(email, 'DELETE', ';') FROM people WHERE id = 0", 1),
        (
            "WITH RECURSIVE n (i) AS (SELECT 1 UNION ALL SELECT i + 1 FROM n WHERE i < 3) TABLE n",
            3,
        ),
    ],
)
def test_query_results_respect_row_limit(database, sql, rows):
    result = Inspector(database, redact=True, timeout_ms=None).answer(sql)
    assert (result.row_count, result.truncated) == (rows, rows == 100)
    assert len(json.loads(result.to_json())["rows"]) == rows
    assert "example.org" not in result.to_json() and "hunter" not in result.to_json()


def test_row_limit_stops_scan_early(spark, database):
    inspector = Inspector(database, redact=True, timeout_ms=None)
    query = "SELECT if(id < 5000, string(id), raise_error('read too far')) FROM range(0, 100000, 1, 100)"
    assert inspector.fetch(inspector.safe_select(query)).truncated
    assert (
        len(user_queries.safe_select(spark, database.folder, sql=query).collect())
        == 100
    )


def test_exported_and_returned_rows_come_from_same_execution(spark, database, tmp_path):
    df = user_queries.safe_select(
        spark,
        database.folder,
        str(tmp_path),
        "SELECT uuid() AS id FROM people",
        3,
        "off",
    )
    assert (
        collect_dicts(df.select("id"))
        == json.loads(read_export_text(spark, tmp_path))["rows"]
    )


def test_fetch_preserves_data_types(database):
    inspector = Inspector(database, timeout_ms=None)
    df = inspector.safe_select(
        """SELECT DATE '1582-10-10', TIMESTAMP '1582-10-10 01:02:03.000004', TIMESTAMP_NTZ '2025-03-09 02:30:00', 1.50,
        X'00', NULL, INTERVAL 3 DAYS, map('a', array(struct(1 AS b))), parse_json('[1]'), CAST('x' AS VARCHAR(3))"""
    )
    assert inspector.fetch(df).objects == values(to_json_rows(df))


def test_string_literals_are_preserved(database):
    row = (
        Inspector(database)
        .safe_select(r"SELECT '{x} public.people', 'it\'s;--' FROM public.people")
        .first()
    )
    assert tuple(row) == ("{x} public.people", "it's;--")
    row = (
        Inspector(database)
        .safe_select(r"""SELECT '${env:HOME}', "$${a}${b}", r'\${c}' FROM people""")
        .first()
    )
    assert tuple(row) == ("${env:HOME}", "$${a}${b}", r"\${c}")


@pytest.mark.parametrize(
    "sql",
    [
        "",
        "DROP TABLE staff",
        "INSERT INTO staff VALUES (3, NULL, NULL)",
        "SELECT 1; TRUNCATE TABLE staff",
        "WITH s AS (TABLE staff) INSERT INTO staff TABLE s",
        "FROM staff INSERT INTO staff SELECT *",
        "SET spark.sql.ansi.enabled = false",
        "SELECT reflect('java.lang.System', 'getenv', 'HOME')",
        "SELECT (SELECT IDENTIFIER('java_' || 'method')('java.lang.System', 'getenv', 'HOME'))",
        "SELECT try_reflect('java.lang.System', 'getenv', 'HOME')",
        "SELECT TRANSFORM(id) USING 'cat' AS (x) FROM people",
        "SELECT ${env:HOME}",
        "SELECT 1 AS `${env:HOME}`",
        "VACUUM people",
        "SELECT * FROM staff",
        "SELECT * FROM people WHERE id IN (SELECT id FROM spark_catalog.default.staff)",
    ],
)
def test_unsafe_statements_are_rejected(spark, database, catalog_table, sql):
    with pytest.raises(UnsafeStatement):
        Inspector(database).safe_select(sql)
    assert spark.table(catalog_table).count() == 2


def test_write_that_bypasses_keyword_check_is_rejected(spark, catalog_table):
    with pytest.raises(UnsafeStatement):
        Inspector(SparkCatalog(spark)).safe_select(
            "WITH s AS (SELECT 3, '--', '') INSERT INTO staff TABLE s"
        )
    assert spark.table(catalog_table).count() == 2


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT * FROM people) a, (SELECT 1",
        "SELECT 1 /* /* */ ( */ ) a, (SELECT 1",
        "TABLE people) x --",
        "SELECT 1 /*",
        "SELECT (",
        "SELECT replace(email, 'a', 'b') FORM people x",
    ],
)
def test_malformed_sql_raises(database, sql):
    with pytest.raises(NotAQuery):
        Inspector(database).safe_select(sql)


def test_pathological_sql_fails_fast(database):
    start_time = time.monotonic()
    outcomes = (
        Inspector(database)
        .answer_all(["SELECT " + token * 200_000 + "x" for token in (";", "\\'")])
        .collect()
    )
    assert [row.outcome for row in outcomes] == ["rejected", "error"]
    assert time.monotonic() - start_time < 30


def test_files_and_temp_views_are_inaccessible(spark, database):
    spark.range(1).createOrReplaceTempView("private_view")
    for sql in (
        "TABLE private_view",
        f"SELECT * FROM parquet.`{database.path('people')}`",
    ):
        with pytest.raises(AnalysisException):
            Inspector(database, redacted_views=True).safe_select(sql)
    spark.catalog.dropTempView("private_view")
    assert not spark.catalog.listTables()


def test_strict_mode_rejects_keywords_in_literals(database):
    with pytest.raises(UnsafeStatement, match="DELETE"):
        Inspector(database, strict=True).safe_select("SELECT 'DELETE'")


def test_only_redacted_views_prevent_leaks_via_aliases_and_filters(database):
    alias_sql = "SELECT DISTINCT pwd AS p FROM people"
    filter_sql = "SELECT count(*) FROM people WHERE pwd LIKE 'h%'"
    result_mode = Inspector(database, redact=True)
    view_mode = Inspector(database, redacted_views=True)
    assert values(result_mode.safe_select(alias_sql)) + values(
        result_mode.safe_select(filter_sql)
    ) == ["hunter", 250]
    assert values(view_mode.safe_select(alias_sql)) + values(
        view_mode.safe_select(filter_sql)
    ) == [MASK, 0]


def test_batch_continues_after_statement_timeout_or_error(database):
    slow_sql = "SELECT max(md5(string(id))) FROM range(0, 100000000000, 1, 2)"
    statements = [slow_sql, "SELECT int(pwd) AS number FROM people", "VALUES 1"]
    start_time = time.monotonic()
    slow, failed, succeeded = (
        Inspector(database, redact=True, timeout_ms=8000)
        .answer_all(statements)
        .collect()
    )
    assert time.monotonic() - start_time < 60
    assert (slow.outcome, failed.outcome, succeeded.outcome) == (
        "timeout",
        "error",
        "ok",
    )
    assert (
        "8000 ms" in slow.message
        and "CAST_INVALID_INPUT" in failed.message
        and "hunter" not in failed.message
    )


@pytest.mark.parametrize(
    "failing", ["int(pwd)", "raise_error(pwd)", "'a' RLIKE concat('(', pwd)"]
)
def test_errors_do_not_leak_values_with_redaction_enabled(database, failing):
    with pytest.raises(StatementFailed) as exc_info:
        Inspector(database, redact=True, timeout_ms=None).answer(
            f"SELECT {failing} AS x FROM people"
        )
    assert "hunter" not in "".join(traceback.format_exception(exc_info.value))


def test_timeout_includes_query_planning(spark, database, tmp_path):
    with pytest.raises(TimeoutError):
        user_queries.safe_select(
            spark,
            database.folder,
            str(tmp_path),
            "SELECT * FROM people LIMIT 0",
            timeout_ms=1,
        )
    assert not list(tmp_path.iterdir())


def test_timed_out_statement_is_cancelled_and_next_succeeds(spark, any_tables):
    log_rows = stored(any_tables, "app_logs")
    errors, timed_out, distinct = user_queries.statement_timeout(
        spark, any_tables
    ).collect()
    assert errors[:4] == (
        1,
        3_600_000,
        "ok",
        sum(row["severity"] == "ERROR" for row in log_rows),
    )
    assert (
        timed_out[:4] == (2, 5000, "timeout", None)
        and 5000 <= timed_out.elapsed_ms <= 20_000
        and timed_out.message
    )
    assert (
        distinct[2:4] == ("ok", len({row["log_id"] for row in log_rows}))
        and distinct.message is None
    )
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    assert not spark.sparkContext.statusTracker().getActiveJobsIds()


def test_safe_select_outcomes_job(spark, any_tables):
    log_count = len(stored(any_tables, "app_logs"))
    outcomes = user_queries.safe_select_outcomes(spark, any_tables).collect()
    successes = [
        ("ok", min(limit, log_count), min(limit, log_count) == 100)
        for limit in (100, 100, 100, 7, 0)
    ]
    assert [row[1:4] for row in outcomes] == successes + [
        ("rejected", None, None)
    ] * 3 + [("error", None, None)] * 2
    assert [bool(row.message) for row in outcomes] == [False] * 5 + [True] * 5


def test_exported_result_preserves_sort_order(spark, data_dir, tmp_path):
    user_queries.safe_select(spark, data_dir, str(tmp_path))
    result = json.loads(read_export_text(spark, tmp_path))
    sort_keys = [(-row["failures"], row["id"]) for row in result["rows"]]
    assert (result["row_count"], result["truncated"], sort_keys) == (
        100,
        True,
        sorted(sort_keys),
    )


def test_explain_statement(spark, database, data_dir):
    steps = user_queries.explain_statement(spark, data_dir).collect()
    scans = [step.details for step in steps if step.operator.startswith("Scan")]
    assert len(scans) == 2 and any("EqualTo(status,disputed)" in scan for scan in scans)
    assert [step.feeds_step for step in steps].count(None) == 1 and any(
        step.moves_data for step in steps
    )
    plan_df = Inspector(database, redact=True).explain(
        "SELECT raise_error(pwd) FROM people WHERE email = 'a@b.co'"
    )
    assert "a@b.co" not in "".join(values(plan_df.select("details")))
    with pytest.raises(UnsafeStatement):
        Inspector(database).explain("DELETE FROM people")
    with pytest.raises(ValueError, match="cannot be planned"):
        Inspector(database).explain("SELECT 1 / 0")
