"""Tests for JDBC reads using the embedded Derby database that ships with Spark. All credentials are synthetic."""

import uuid
from contextlib import closing

import pytest
from pyspark.sql.functions import spark_partition_id
from veilframe.operators.catalog import inventory_by_url
from veilframe.plans.shaping import create_local_df

IDS = [None, -(2**63), -5, 0, 1, 2, 2, 3, 10**12, 2**63 - 1]
NOTES = [
    None,
    "",
    " padded ",
    "Ünï🙁",
    "x" * 70_000,
    "a@b.co",
    "a@b.co",
    "CASE",
    "line\nbreak",
    "it's",
]


@pytest.fixture(scope="module")
def url(spark):
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    jdbc_url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    tables = {
        "notes": zip(IDS, NOTES),
        "dense": ((n, "x") for n in range(100)),
        "single": [(7, "x")],
        "nothing": [],
    }
    for name, rows in tables.items():
        create_local_df(spark, rows, "id bigint, note string").write.jdbc(
            f"{jdbc_url};create=true", f'"public"."{name}"'
        )
    return jdbc_url


def execute(spark, url, *statements):
    with closing(spark._jvm.java.sql.DriverManager.getConnection(url)) as connection:
        for statement in statements:
            connection.createStatement().execute(statement)


def count_rows_per_partition(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def test_inventory_counts_rows_only_when_statistics_are_missing(spark, url, tmp_path):
    execute(
        spark,
        url,
        "CREATE TABLE stock.measured (id INT)",
        "INSERT INTO stock.measured VALUES 1, 2, 3",
        "CREATE INDEX stock.by_id ON stock.measured (id)",
        "CALL SYSCS_UTIL.SYSCS_UPDATE_STATISTICS('STOCK', 'MEASURED', 'BY_ID')",
        "INSERT INTO stock.measured VALUES 0",
        "CREATE VIEW stock.viewed AS SELECT id FROM stock.measured",
        "CREATE VIEW stock.failing AS SELECT id FROM stock.measured WHERE 1 / id > 0",
    )
    failing_view, analyzed_table, view = inventory_by_url(
        spark, url, str(tmp_path), "STOCK"
    ).collect()
    assert (failing_view[1:], view[1:]) == (
        ("FAILING", None, False, 0, "0 bytes"),
        ("VIEWED", 4, True, 0, "0 bytes"),
    )
    assert (
        analyzed_table[1:4] == ("MEASURED", 3, False) and analyzed_table.total_bytes > 0
    )
    assert spark.read.json(str(tmp_path)).count() == 3
