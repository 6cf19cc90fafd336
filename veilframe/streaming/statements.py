"""Streaming audit of logged SQL statements. The statements are never executed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag, lit, pmod, when
from pyspark.sql.streaming import StreamingQuery

from veilframe.functions.measures import micros_between
from veilframe.functions.text import redact_text
from veilframe.operators.statement_audit import classify
from veilframe.plans.shaping import union_all
from veilframe.sources.files import Files
from veilframe.sources.replacement import staging
from veilframe.streaming.batches import BatchTable, deduplicate_batch
from veilframe.streaming.runner import StreamingAggregateTable, start

STATEMENT_SCHEMA = "statement_id bigint, session_id bigint, db_user string, issued_at timestamp_ntz, sql_text string, duration_ms int"


class StatementValidator:
    """Redact each distinct statement and route it exactly once to the ``accepted`` or ``rejected`` table."""

    DESTINATIONS = ("accepted", "rejected")
    _STORED = "statement_id bigint, reason string, db_user string, issued_at timestamp_ntz, safe_text string"

    def __init__(self, spark: SparkSession, target: str):
        self._spark, self._target = spark, target
        self._tables = {
            name: BatchTable(spark, f"{target}/{name}", self._STORED)
            for name in self.DESTINATIONS
        }

    def follow(
        self,
        log_df: DataFrame,
        trigger_interval: str | None = None,
        repeats_within: str | None = None,
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._route(
                deduplicate_batch(
                    batch_df,
                    "statement_id",
                    list(self._tables.values()),
                    repeats_within,
                ),
                batch_id,
            )

        return start(
            self._spark,
            log_df.writeStream.foreachBatch(process_batch),
            f"{self._target}/_progress",
            trigger_interval,
        )

    def table(self, destination: str) -> DataFrame:
        """Read the ``accepted`` or ``rejected`` table."""
        return self._tables[destination].read()

    def read(self) -> DataFrame:
        """Return the union of both tables, with a ``destination`` column identifying each row's table."""
        combined_df = union_all(
            self.table(name).withColumn("destination", lit(name))
            for name in self.DESTINATIONS
        )
        return combined_df.select(
            "statement_id", "destination", "reason", "db_user", "issued_at", "safe_text"
        )

    def _route(self, statements_df: DataFrame, batch_id: int) -> None:
        """Stage both destination partitions in a single write, then rename each into its table."""
        routed_df = classify(statements_df).select(
            "statement_id",
            when(col("is_read_only"), "accepted")
            .otherwise("rejected")
            .alias("destination"),
            "reason",
            "db_user",
            "issued_at",
            redact_text(col("sql_text")).alias("safe_text"),
        )
        with staging(Files(self._spark, self._target), self._target) as staging_dir:
            routed_df.write.partitionBy("destination").parquet(staging_dir)
            for destination, table in self._tables.items():
                table.adopt(f"{staging_dir}/destination={destination}", batch_id)


class RejectionBursts:
    """Sessionize each user's rejected statements into bursts, with at most ``gap_seconds`` between rejections.

    The stream aggregates rejections per user into ``gap_seconds``-wide time buckets. Rejections in one bucket always
    share a burst, so bursts can be derived from the buckets alone, regardless of per-user volume or late data.
    """

    def __init__(self, spark: SparkSession, target: str, gap_seconds: int = 300):
        self._gap_micros = gap_seconds * 1_000_000
        self._slots = StreamingAggregateTable(
            spark, target, f"slots_of_{gap_seconds}s", ["db_user", "slot"]
        )

    def follow(
        self,
        log_df: DataFrame,
        trigger_interval: str | None = None,
        repeats_within: str | None = None,
    ) -> StreamingQuery:
        agg_funcs = {"first_at": F.min, "last_at": F.max, "rejections": F.sum}
        return self._slots.follow_once(
            log_df,
            "statement_id",
            self._refused,
            self._slotted,
            agg_funcs,
            trigger_interval,
            repeats_within,
        )

    def read(self, min_rejections: int = 3) -> DataFrame:
        user_window = Window.partitionBy("db_user").orderBy("slot")
        is_new_burst = (
            micros_between(lag("last_at").over(user_window), col("first_at"))
            > self._gap_micros
        )
        sessionized_df = (
            self._slots.read()
            .withColumn("opens", is_new_burst)
            .withColumn("burst", count_if("opens").over(user_window))
        )
        bursts_df = sessionized_df.groupBy("db_user", "burst").agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("rejections").alias("rejections"),
        )
        return bursts_df.filter(col("rejections") >= min_rejections).drop("burst")

    @staticmethod
    def _refused(log_df: DataFrame) -> DataFrame:
        rejected_df = classify(log_df.filter("db_user IS NOT NULL")).filter(
            "NOT is_read_only"
        )
        return rejected_df.select("statement_id", "db_user", "issued_at")

    def _slotted(self, rejected_df: DataFrame) -> DataFrame:
        epoch_micros = micros_between(
            expr("TIMESTAMP_NTZ '1970-01-01'"), col("issued_at")
        )
        bucketed_df = rejected_df.withColumn(
            "slot", epoch_micros - pmod(epoch_micros, lit(self._gap_micros))
        )
        return bucketed_df.selectExpr(
            "db_user",
            "slot",
            "issued_at AS first_at",
            "issued_at AS last_at",
            "1L AS rejections",
        )
