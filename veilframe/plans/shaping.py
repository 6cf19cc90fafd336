"""Helpers that control where and how often Spark evaluates a plan, without changing its result."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from veilframe.functions.quoting import unique_column_name

Item = TypeVar("Item")
Result = TypeVar("Result")

_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 64 << 10
_MAX_CONCURRENT_JOBS = 8


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from input file sizes, without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_input(df: DataFrame, size_bytes: int | None = None) -> DataFrame:
    """Repartition a small input across the available cores before expensive text processing.

    Spark does not split an input of a few megabytes, even though pattern matching on it can take seconds. Inputs large
    enough to use every core are returned unchanged, so they are never shuffled. Streaming DataFrames have no size
    estimate and require ``size_bytes``.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df) if size_bytes is None else size_bytes
    num_partitions = min(cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < cores * _MIN_SPLIT_BYTES
        else df
    )


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind an optimizer barrier so that downstream filters do not recompute them.

    Predicate pushdown through a projection inlines the projected expressions into the filter. A filter cannot be pushed
    below the generator that produces its column, so the columns are passed through a single-row generator.
    """
    temp_columns = {
        unique_column_name(f"_once_{name}", df): expr for name, expr in columns.items()
    }
    record = struct(
        *[col(temp_name).alias(name) for temp_name, name in zip(temp_columns, columns)]
    )
    return (
        df.withColumns(temp_columns)
        .drop(*columns)
        .select("*", inline(array(record)))
        .drop(*temp_columns)
    )


def top_rows(sorted_df: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` sorted rows as a top-k that downstream operations cannot turn into a full sort.

    The optimizer pushes projections between a sort and its limit, which can prevent it from fusing the two.
    """
    return evaluate_once(sorted_df.limit(limit), _fence=lit(True)).drop("_fence")


def materialize_head(df: DataFrame, limit: int) -> DataFrame:
    """Eagerly collect the first ``limit`` rows into a local relation. Scans stop early and data stays in the JVM."""
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            df._jdf.takeAsList(limit), df._jdf.schema()
        ),
        spark,
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("There is nothing to combine")
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a small metadata DataFrame as a local relation, which can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, inheriting the caller's job group and tags."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
