"""Ingest JSON payloads into a typed, redacted table, and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from veilframe.operators.payloads import LOADED, parse_payloads
from veilframe.plans.shaping import run_concurrently, repartition_small_input, union_all
from veilframe.plans.workspace import materialize
from veilframe.sources.versions import VersionedDirectory


class PayloadStore:
    """Two append-only tables under ``target``: ``loaded`` and ``quarantine``. Neither stores unredacted values."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        key: str,
        payload_column: str,
        schema: StructType,
    ):
        self._spark = spark
        self._key = key
        self._payload = payload_column
        self._declared = schema
        self._loaded = VersionedDirectory(spark, f"{target}/loaded")
        self._quarantine = VersionedDirectory(spark, f"{target}/quarantine")

    def ingest(self, batch_df: DataFrame) -> None:
        """Deduplicate and append records whose key is in neither table. Idempotent, even after a partial run."""
        new_df = batch_df.select(self._key, self._payload).dropDuplicates([self._key])
        if existing_paths := self._parts(self._loaded) + self._parts(self._quarantine):
            existing_keys = self._spark.read.schema(
                new_df.select(self._key).schema
            ).parquet(*existing_paths)
            # Spark would push an anti join below the deduplication and shuffle all duplicates of a key to one task.
            new_df = new_df.join(
                existing_keys.withColumn("_stored", lit(True)), self._key, "left"
            )
            new_df = new_df.filter("_stored IS NULL").drop("_stored")
        parsed_df = materialize(
            parse_payloads(
                repartition_small_input(new_df), self._payload, self._declared
            ),
            "ingest",
        )
        is_loaded = col("outcome") == LOADED
        dfs_by_table = {
            self._loaded: parsed_df.filter(is_loaded).drop("outcome", self._payload),
            self._quarantine: parsed_df.filter(~is_loaded).select(
                self._key, "outcome", self._payload
            ),
        }
        run_concurrently(
            self._spark,
            lambda table: dfs_by_table[table].write.parquet(table.next_path()),
            dfs_by_table,
        )

    def loaded(self) -> DataFrame:
        """Return the successfully loaded records as typed rows."""
        return self._spark.read.parquet(*self._parts(self._loaded))

    def quarantined(self) -> DataFrame:
        """Return the quarantined records with their outcome and redacted payload."""
        return self._spark.read.parquet(*self._parts(self._quarantine))

    def outcomes(self) -> DataFrame:
        """Return every ingested record with its outcome and, if it was loaded, its parsed values."""
        loaded_df = self.loaded().withColumn("outcome", lit(LOADED))
        return union_all([self.quarantined().drop(self._payload), loaded_df])

    @staticmethod
    def _parts(table: VersionedDirectory) -> list[str]:
        return [version.path for version in table.newest_first()]
