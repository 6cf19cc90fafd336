"""Helpers for reading file streams and starting checkpointed streaming queries.

Every stream takes a ``trigger_interval`` such as ``"1 minute"``. Without one, the query processes all available data
and stops, which suits scheduled jobs. No stream sets an event-time watermark, because late rows must be included no
matter how late they arrive.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from veilframe import limits
from veilframe.plans.shaping import create_local_df
from veilframe.plans.workspace import is_local_mode
from veilframe.sources.files import Files
from veilframe.sources.versions import MergeOnReadTable
from veilframe.streaming.batches import BatchTable, deduplicate_batch

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = limits.FILES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet directory or single file as a stream. A backlog is split across multiple micro-batches."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    fs = Files(spark, path)
    if fs.exists(path) and not fs.is_folder(path):
        # The file source requires a directory or a glob, so convert a single file's path to a glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return reader.parquet(path)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming query with the given checkpoint location."""
    writer = writer.option("checkpointLocation", checkpoint_dir)
    with _local_shuffle_partitions(spark):
        return (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        ).start()


def start_append_stream(
    df: DataFrame, target: str, table: str, trigger_interval: str | None
) -> StreamingQuery:
    """Append each row exactly once to the Parquet table ``<target>/<table>``."""
    writer = df.writeStream.format("parquet").option("path", f"{target}/{table}")
    return start(
        df.sparkSession, writer, f"{target}/_progress/{table}", trigger_interval
    )


class StreamingAggregateTable:
    """An aggregate table at ``<target>/<table>``, updated incrementally by a streaming query."""

    def __init__(
        self, spark: SparkSession, target: str, table: str, key: Sequence[str]
    ):
        self._progress = f"{target}/_progress/{table}"
        self._counted = f"{target}/{table}_facts"
        self._key = list(key)
        self._table = MergeOnReadTable(
            spark, f"{target}/{table}", key, order=["_batch"]
        )
        self._nothing_yet: DataFrame | None = None

    def follow(self, agg_df: DataFrame, trigger_interval: str | None) -> StreamingQuery:
        """Upsert the groups updated by each micro-batch. Rows hold cumulative totals, so replays are idempotent."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._table.merge(
                batch_df.withColumn("_batch", lit(batch_id).cast("bigint"))
            )

        self._nothing_yet = create_local_df(agg_df.sparkSession, [], agg_df.schema)
        writer = agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
        return start(agg_df.sparkSession, writer, self._progress, trigger_interval)

    def follow_once(
        self,
        df: DataFrame,
        id_col: str,
        to_facts: Callable[[DataFrame], DataFrame],
        to_partial_aggs: Callable[[DataFrame], DataFrame],
        agg_funcs: Mapping[str, Callable[[str], Column]],
        trigger_interval: str | None,
        repeats_within: str | None,
    ) -> StreamingQuery:
        """Deduplicate a stream on ``id_col`` and maintain running aggregates over it.

        ``to_facts`` maps each input row to at most one compact fact row, which is stored. ``to_partial_aggs`` converts
        facts to the aggregate table's schema, and ``agg_funcs`` merges those rows per column (e.g. sum, min or max).
        """
        spark = df.sparkSession
        empty_facts_df = to_facts(create_local_df(df.sparkSession, [], df.schema))
        fact_table = BatchTable(spark, self._counted, empty_facts_df.schema)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            facts_df = fact_table.add(
                deduplicate_batch(
                    batch_df, id_col, [fact_table], repeats_within, to_facts
                ),
                batch_id,
            )
            partials_df = to_partial_aggs(facts_df).withColumn(
                "_batch", lit(-1).cast("bigint")
            )
            if self._table.exists():
                batch_keys_df = partials_df.select(
                    struct(*self._key).alias("_touched")
                ).distinct()
                existing_df = self._table.read().join(
                    batch_keys_df, struct(*self._key) == col("_touched"), "left_semi"
                )
                partials_df = partials_df.unionByName(existing_df)
            agg_exprs = [
                agg_func(name).alias(name)
                for name, agg_func in {**agg_funcs, "_batch": F.max}.items()
            ]
            # Skip groups that this batch already updated before a restart, to avoid double counting.
            updates_df = (
                partials_df.groupBy(*self._key)
                .agg(*agg_exprs)
                .filter(col("_batch") < batch_id)
            )
            self._table.merge(
                updates_df.withColumn("_batch", lit(batch_id).cast("bigint"))
            )

        self._nothing_yet = to_partial_aggs(empty_facts_df)
        return start(
            spark,
            df.writeStream.foreachBatch(process_batch),
            self._progress,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return the current aggregates, or an empty DataFrame if the started query has not written a batch yet."""
        if self._nothing_yet is not None and not self._table.exists():
            return self._nothing_yet
        return self._table.read().drop("_batch")


@contextmanager
def _local_shuffle_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily use one shuffle partition per core in local mode, unless explicitly configured.

    A streaming query copies the setting when it starts.
    """
    should_override = (
        is_local_mode(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None
    )
    if should_override:
        spark.conf.set(
            _SHUFFLE_PARTITIONS_KEY, str(spark.sparkContext.defaultParallelism)
        )
    try:
        yield
    finally:
        if should_override:
            spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)
