"""Streaming audit of calls to the inspection tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from veilframe.operators.tool_calls import validate_calls
from veilframe.streaming.runner import StreamingAggregateTable, start_append_stream

CALL_SCHEMA = "call_id bigint, db_user string, called_at timestamp_ntz, tool string, arguments string"


class ToolCallAuditLog:
    """A table of tool call outcomes, with daily aggregates maintained by a second, downstream query."""

    def __init__(self, spark: SparkSession, target: str):
        self._spark, self._target = spark, target
        self._totals = StreamingAggregateTable(
            spark, target, "daily", ["called_on", "tool", "outcome"]
        )

    def record(
        self, calls_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Validate each call and append its outcome. Arguments are not stored because they may contain PII."""
        return start_append_stream(
            validate_calls(calls_df), self._target, "outcomes", trigger_interval
        )

    def total(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Aggregate the recorded outcomes by day, tool and outcome. Start this query after :meth:`record`."""
        reader = self._spark.readStream.schema(
            "called_at timestamp_ntz, tool string, outcome string"
        )
        daily_groups = reader.parquet(f"{self._target}/outcomes").groupBy(
            col("called_at").cast("date").alias("called_on"),
            when(col("outcome") == "unknown_tool", "unknown")
            .otherwise(col("tool"))
            .alias("tool"),
            "outcome",
        )
        return self._totals.follow(
            daily_groups.agg(
                count("*").alias("calls"), F.max("called_at").alias("last_call")
            ),
            trigger_interval,
        )

    def outcomes(self) -> DataFrame:
        return self._spark.read.parquet(f"{self._target}/outcomes")

    def daily_totals(self) -> DataFrame:
        return self._totals.read()
