"""Streaming redaction of application logs. Raw text is never stored in outputs or checkpoints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, size
from pyspark.sql.streaming import StreamingQuery

from veilframe.functions.text import extract_marker_kinds, redact_text, count_by_kind
from veilframe.operators.redaction import redact_table
from veilframe.plans.shaping import evaluate_once
from veilframe.streaming.batches import BatchTable, deduplicate_batch
from veilframe.streaming.runner import StreamingAggregateTable, start

LOG_SCHEMA = "log_id bigint, logged_at timestamp_ntz, service string, severity string, customer_id bigint, message string"


class RedactedLogTable:
    """A table of redacted log lines that is safe to share. Each distinct line is written exactly once."""

    def __init__(self, spark: SparkSession, target: str):
        self._spark = spark
        self._progress = f"{target}/_progress/lines"
        self._lines = BatchTable(spark, f"{target}/lines", LOG_SCHEMA)

    def follow(
        self,
        logs_df: DataFrame,
        trigger_interval: str | None = None,
        repeats_within: str | None = None,
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._lines.add(
                redact_table(
                    deduplicate_batch(batch_df, "log_id", [self._lines], repeats_within)
                ),
                batch_id,
            )

        return start(
            self._spark,
            logs_df.writeStream.foreachBatch(process_batch),
            self._progress,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        return self._lines.read()


class HourlyRedactionCounts:
    """Counts of redaction markers and of the log lines containing them, by hour, service and marker kind."""

    _KEY = ("hour_start", "service", "kind")

    def __init__(self, spark: SparkSession, target: str):
        self._totals = StreamingAggregateTable(spark, target, "hours", self._KEY)

    def follow(
        self,
        logs_df: DataFrame,
        trigger_interval: str | None = None,
        repeats_within: str | None = None,
    ) -> StreamingQuery:
        agg_funcs = {"markers": F.sum, "log_lines": F.sum}
        return self._totals.follow_once(
            logs_df,
            "log_id",
            self._exposed,
            self._tallies,
            agg_funcs,
            trigger_interval,
            repeats_within,
        )

    def read(self) -> DataFrame:
        return self._totals.read()

    @staticmethod
    def _exposed(logs_df: DataFrame) -> DataFrame:
        """Keep lines with redaction markers. Runs before deduplication, so other lines are never shuffled or stored."""
        hour_start = expr(
            "CAST(CAST(logged_at AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(logged_at))"
        )
        markers_df = evaluate_once(
            logs_df.filter("logged_at IS NOT NULL"),
            kinds=extract_marker_kinds(redact_text(col("message"))),
        )
        return markers_df.filter(size("kinds") > 0).select(
            "log_id", hour_start.alias("hour_start"), "service", "kinds"
        )

    def _tallies(self, markers_df: DataFrame) -> DataFrame:
        counts_df = markers_df.select(
            *self._KEY[:2], inline(count_by_kind(col("kinds")))
        )
        return counts_df.selectExpr(
            *self._KEY, "CAST(markers AS BIGINT)", "1L AS log_lines"
        )
