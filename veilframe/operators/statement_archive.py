"""Daily audit table of SQL statements. Raw SQL text is never stored."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from veilframe.functions.text import redact_text
from veilframe.operators.statement_audit import classify
from veilframe.sources.replacement import replacing

_SCHEMA = (
    "statement_id bigint, issued_on date, session_id bigint, db_user string, is_read_only boolean, reason string, "
    "safe_text string"
)


class StatementArchive:
    """Parquet table partitioned by ``issued_on``. Publishing overwrites exactly the partitions in its date range."""

    def __init__(self, spark: SparkSession, target: str):
        self._spark, self._target = spark, target

    def publish(
        self, log: DataFrame, first_day: date = date.min, last_day: date = date.max
    ) -> None:
        """Normalize, classify, redact and write the statements issued in the inclusive date range."""
        if first_day > last_day:
            raise ValueError("The first day lies after the last")
        timestamp_type = log.schema["issued_at"].dataType
        if first_day > date.min:
            log = log.filter(col("issued_at") >= lit(first_day).cast(timestamp_type))
        if last_day < date.max:
            log = log.filter(
                col("issued_at")
                < lit(last_day + timedelta(days=1)).cast(timestamp_type)
            )
        audit_df = classify(log).select(
            "statement_id",
            col("issued_at").cast("date").alias("issued_on"),
            "session_id",
            "db_user",
            "is_read_only",
            "reason",
            redact_text(col("normalized")).alias("safe_text"),
        )
        first_partition = f"issued_on={first_day}"
        last_partition = f"issued_on={last_day}"
        with replacing(
            self._spark,
            self._target,
            lambda name: first_partition <= name <= last_partition,
        ) as temp_path:
            # Rebalance to avoid small files while still splitting a skewed day across many tasks.
            audit_df.distinct().hint("rebalance", "issued_on").write.partitionBy(
                "issued_on"
            ).parquet(temp_path)

    def read(self, first_day: date = date.min, last_day: date = date.max) -> DataFrame:
        """Read the published rows in the inclusive date range. Other partitions are pruned."""
        df = (
            self._spark.read.schema(_SCHEMA)
            .parquet(self._target)
            .select(*StructType.fromDDL(_SCHEMA).names)
        )
        return df.filter(f"issued_on BETWEEN DATE '{first_day}' AND DATE '{last_day}'")
