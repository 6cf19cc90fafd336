"""Incremental processing of change feeds and append-only tables, without full rescans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from veilframe.functions.quoting import column
from veilframe.operators.mirror import RedactedMirror
from veilframe.operators.profiling import column_profile
from veilframe.streaming.runner import StreamingAggregateTable, start


def merge_change_feed(
    mirror: RedactedMirror,
    changes_df: DataFrame,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of a change feed into the mirror. Merges are idempotent, so the query is stateless."""
    writer = changes_df.writeStream.foreachBatch(
        lambda batch_df, _: mirror.apply(batch_df)
    )
    return start(changes_df.sparkSession, writer, checkpoint_dir, trigger_interval)


class DailyProfile:
    """Daily row count, null count and maximum string length for each column.

    ``moment`` names the input timestamp column, and ``day`` names the output date column derived from it.
    """

    def __init__(self, spark: SparkSession, target: str, moment: str, day: str):
        self._moment, self._day = moment, day
        self._totals = StreamingAggregateTable(
            spark, target, "profile", [day, "column_name"]
        )

    def follow(
        self, df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        dated_df = df.withColumn(self._day, column(self._moment).cast("date"))
        return self._totals.follow(
            column_profile(dated_df, by=[self._day]).drop("ordinal", "data_type"),
            trigger_interval,
        )

    def read(self) -> DataFrame:
        return self._totals.read()
