"""Shared test helpers."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow.parquet as pq


def collect_dicts(df):
    """Collect a DataFrame's rows as plain dictionaries."""
    return df.toArrow().to_pylist()


def values(df):
    """Collect the values of the first column."""
    return [row[0] for row in df.collect()]


def stored(data_dir, table):
    """Read a Parquet table's rows without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual, expected):
    """Assert that rows and columns match, including duplicates, in any row order. Floats use a relative tolerance."""

    def non_float_key(row):
        return repr(
            [
                (name, value)
                for name, value in row.items()
                if not isinstance(value, float)
            ]
        )

    actual = sorted(actual, key=non_float_key)
    expected = sorted(expected, key=non_float_key)
    for left, right in zip(actual, expected):
        assert non_float_key(left) == non_float_key(
            right
        ), f"\n{non_float_key(left)[:1500]}\n{non_float_key(right)[:1500]}"
        for name, value in left.items():
            assert not isinstance(value, float) or math.isclose(
                value, right[name], rel_tol=1e-9
            ), (left, right)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


# Disable automatic broadcast joins and AQE partition coalescing so small tables get the same plans as large ones.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Spark config for each dataset, keyed by fixture name. The edge-case dataset also uses a time zone with DST.
DATASET_CONFS = {
    "data_dir": {},
    "odd_dir": {**LARGE_TABLE_CONF, "spark.sql.session.timeZone": "America/New_York"},
    "empty_dir": {},
}
