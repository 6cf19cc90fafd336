"""Exactly-once delivery from an at-least-once source, by deduplicating each micro-batch against IDs already written."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from veilframe.functions.quoting import column, sql_string
from veilframe.plans.shaping import create_local_df, union_all
from veilframe.sources.files import Files
from veilframe.sources.replacement import staging


class BatchTable:
    """A Parquet table with one partition per micro-batch, each written atomically and idempotently."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._files = Files(spark, path)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch unless a previous attempt already committed it, and return its stored rows."""
        if not self._files.exists(self._folder(batch_id)):
            with staging(self._files, self._path) as staging_dir:
                df.write.parquet(staging_dir)
                self.adopt(staging_dir, batch_id)
        return self._spark.read.schema(self._schema).parquet(self._folder(batch_id))

    def adopt(self, staging_dir: str, batch_id: int) -> None:
        """Rename ``staging_dir`` into the table. No-op if it does not exist or the batch is already committed."""
        if self._files.exists(staging_dir) and not self._files.exists(
            self._folder(batch_id)
        ):
            self._files.move(staging_dir, self._folder(batch_id))

    def read(self, lookback: str | None = None) -> DataFrame:
        """Read all rows, or only those written within ``lookback`` (e.g. ``"7 days"``) without opening older files."""
        if not self.exists():
            return create_local_df(self._spark, [], self._schema)
        df = self._spark.read.schema(self._schema).parquet(self._path)
        if lookback:
            df = df.filter(
                f"_metadata.file_modification_time >= now() - INTERVAL {sql_string(lookback)}"
            )
        return df.drop("batch")

    def _folder(self, batch_id: int) -> str:
        return f"{self._path}/batch={batch_id}"


def deduplicate_batch(
    batch_df: DataFrame,
    key: str,
    sink_tables: Sequence[BatchTable],
    repeats_within: str | None = None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply ``transform`` to a batch and return one row for each key not already in ``sink_tables``.

    Duplicates within the batch are combined map-side, before the shuffle. Only the key column is read from the sinks,
    and only from files whose key range overlaps the batch's. If duplicates always arrive within ``repeats_within`` of
    the original, older batches are skipped too. That window uses processing time, so late rows are never dropped.
    """
    deduped_df = transform(batch_df).dropDuplicates([key])
    if not any(table.exists() for table in sink_tables):
        return deduped_df
    min_key, max_key = batch_df.agg(F.min(column(key)), F.max(column(key))).first()
    seen_df = union_all(
        table.read(repeats_within).select(column(key), lit(True).alias("_seen"))
        for table in sink_tables
    )
    # Avoid an anti join: Spark would push it below the deduplication and shuffle all duplicates of a key to one task.
    joined_df = deduped_df.join(
        seen_df.filter(column(key).between(min_key, max_key)), key, "left"
    )
    return joined_df.filter("_seen IS NULL").select(*map(column, deduped_df.columns))
