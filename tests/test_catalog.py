"""Tests comparing declared catalog metadata with observed data. Catalog entries and addresses are synthetic."""

import json
from collections import defaultdict

import pytest

from tests import model
from tests.support import collect_dicts, run_sql, stored
from veilframe import Inspector, ParquetFolder
from veilframe.functions.names import InvalidTableName
from veilframe.jobs import catalog as jobs
from veilframe.jobs import catalog_sql
from veilframe.jobs.inputs import APPLICATION_TABLES
from veilframe.operators.catalog import Catalog
from veilframe.operators.declared_columns import (
    ColumnDeclaration,
    check_declared_columns,
)
from veilframe.operators.declared_keys import check_declared_keys
from veilframe.plans.shaping import create_local_df

RELATIONS = [
    (1, "public", "people", "r"),
    (2, "public", "broken", "r"),
    (3, "other", "people", "v"),
]
COLUMNS = [
    (1, 1, "id", "NO", 1, 1),
    (1, 2, "mail", "NO", 6, None, 1, "ID", "'desk@example.org'"),
    (1, 3, "mail", "YES", 99),
    (1, 4, "Note", "YES"),
    (1, 5, "boss", "YES", None, None, 1, "id"),
    (3, 1, "note", "NO", 1),
]


@pytest.fixture(scope="module")
def catalog(spark):
    columns_schema = (
        "table_id long, ordinal int, column_name string, is_nullable string, max_length int, pk_position int, "
        "ref_table_id long, ref_column string, column_default string, data_type string"
    )
    relations = create_local_df(
        spark,
        RELATIONS,
        "table_id long, schema_name string, table_name string, kind string",
    )
    return Catalog(relations, create_local_df(spark, COLUMNS, columns_schema))


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("declared")
    rows = [
        (10, "é@b.co", "x", 10.0),
        (11, "a@b.co ", None, 10.5),
        (11, "a@b.co ", None, None),
        (12, None, None, 12),
    ]
    create_local_df(
        spark, rows, "id int, mail string, note string, boss double"
    ).write.parquet(f"{folder}/people.parquet")
    (folder / "broken.parquet").write_text("deliberately not Parquet")
    return ParquetFolder(spark, folder)


def test_detects_declared_column_violations(catalog, database):
    def run_check(*overrides):
        result_df = check_declared_columns(
            catalog, database.tables("people"), overrides
        )
        return sorted(row[1:] for row in result_df.collect())

    assert run_check() == [
        ("Note", "missing", True, None, None, None, None, False),
        ("boss", "both", True, None, 1, None, 0, True),
        ("id", "both", False, 1, 0, None, 0, True),
        ("mail", "both", False, 6, 1, 7, 2, False),
        ("note", "undeclared", None, None, 3, 1, 0, False),
    ]
    assert run_check(ColumnDeclaration("people", "mail", True, 7))[3] == (
        "mail",
        "both",
        True,
        7,
        1,
        7,
        0,
        True,
    )


def test_detects_declared_key_violations(catalog, database):
    assert sorted(
        row[2:] for row in check_declared_keys(catalog, database).collect()
    ) == [
        ("boss", "public.people", "id", 4, 1, False),
        ("id", None, None, 4, 1, False),
        ("mail", "public.people", "ID", None, None, None),
    ]


def test_describe_database_respects_schema_table_and_redaction_options(
    spark, catalog, database
):
    index_rows = [(1, "b", "a@b.co"), (1, "B", "x")]
    indexes = create_local_df(
        spark, index_rows, "table_id long, index_name string, definition string"
    )
    people, broken = sorted(
        Inspector(database, True)
        .describe_database(catalog, indexes, "public", None, 9)
        .collect()
    )
    assert (people.row_count, len(people.sample_rows)) == (4, 4)
    assert people.indexes == [("B", "x"), ("b", "[REDACTED:email]")]
    assert people.column_list[1][3:] == ("'[REDACTED:email]'", 6, 1, 7)
    assert broken[1:] == ("public.broken", None, [], [], [], [], None)
    (unredacted,) = (
        Inspector(database)
        .describe_database(catalog, indexes, table="people")
        .collect()
    )
    assert (unredacted.indexes[1].definition, len(unredacted.sample_rows)) == (
        "a@b.co",
        3,
    )
    with pytest.raises(InvalidTableName):
        jobs.describe_database(spark, database.folder, table="people; --")


def measures(rows, column):
    lengths = [len(row[column]) for row in rows if isinstance(row[column], str)]
    return {
        "null_count": sum(row[column] is None for row in rows),
        "observed_max_length": max(lengths, default=None),
    }


def test_database_description(spark, any_tables):
    declared = {
        row["table_id"]: row
        for row in run_sql(catalog_sql.RELATION_DESCRIPTIONS, any_tables)
    }
    tables = {f"public.{name}": stored(any_tables, name) for name in APPLICATION_TABLES}
    indexes = defaultdict(list)
    for row in sorted(
        stored(any_tables, "catalog_indexes"), key=lambda row: row["index_name"]
    ):
        indexes[row["table_id"]].append(
            {"name": row["index_name"], "definition": model.redact(row["definition"])}
        )
    for actual in collect_dicts(jobs.describe_database(spark, any_tables)):
        expected = declared.pop(actual["table_id"])
        rows = tables.get(actual["qualified_name"])
        for column in expected["column_list"]:
            column["column_default"] = model.redact(column["column_default"])
            is_stored = rows and column["name"] in rows[0]
            column |= (
                measures(rows, column["name"])
                if is_stored
                else dict.fromkeys(measures([], ""))
            )
        sample = actual.pop("sample_rows")
        assert actual == expected | {
            "row_count": rows and len(rows),
            "indexes": indexes[actual["table_id"]],
        }
        assert (sample and [list(json.loads(row)) for row in sample]) == (
            rows and [list(rows[0])] * 3
        )
    assert not declared


def test_declared_column_check_on_application_tables(spark, any_tables):
    report = collect_dicts(jobs.declared_column_check(spark, any_tables))
    actual = {(row["table_name"], row["column_name"]): row for row in report}
    for table in APPLICATION_TABLES:
        rows = stored(any_tables, table)
        assert all(
            measures(rows, name).items() <= actual[table, name].items()
            for row in rows[:1]
            for name in row
        )
    overlong_count = sum(
        len(row["message"] or "") > 255 for row in stored(any_tables, "app_logs")
    )
    assert actual["app_logs", "message"]["overlong_rows"] == overlong_count
    assert actual["payments", "settled_at"]["presence"] == "missing"
