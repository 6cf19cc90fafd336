"""Maintain a redacted copy of a table from its change data capture (CDC) feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from veilframe.functions.quoting import column
from veilframe.operators.redaction import redact_table
from veilframe.plans.ordering import latest_per_key
from veilframe.sources.versions import MergeOnReadTable


class RedactedMirror:
    """A redacted replica that keeps the latest change per key by ``changed_at``, then by highest ``change_id``.

    Each stored row records the change that produced it, and deletes are stored as tombstones. Applying changes is
    therefore idempotent and independent of order and batching. Values are redacted once, before they are stored.
    """

    def __init__(self, spark: SparkSession, target: str, key: str):
        self._key = key
        self._table = MergeOnReadTable(
            spark, target, [key], order=["changed_at", "last_change_id"]
        )

    def start_from(self, snapshot_df: DataFrame) -> None:
        """Initialize the mirror from a snapshot. Does nothing if the mirror already exists."""
        if not self._table.exists():
            null_cdc_exprs = [
                "CAST(NULL AS BIGINT) AS last_change_id",
                "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
            ]
            self._table.replace(
                redact_table(snapshot_df).selectExpr(
                    "*", *null_cdc_exprs, "false AS deleted"
                )
            )

    def apply(self, changes_df: DataFrame) -> None:
        """Merge change records, which have the snapshot's columns plus ``change_id``, ``changed_at`` and ``op``.

        The op ``delete`` removes the key; any other op upserts the full row.
        """
        if not self._table.exists():
            raise FileNotFoundError(
                "Start the mirror from a snapshot before applying changes"
            )
        is_delete = col("op").eqNullSafe("delete")
        data_cols = [
            (
                column(name) if name == self._key else when(~is_delete, column(name))
            ).alias(name)
            for name in changes_df.columns
            if name not in ("change_id", "changed_at", "op")
        ]
        latest_df = latest_per_key(
            changes_df, [self._key], ["changed_at", "change_id"]
        ).select(
            *data_cols,
            col("change_id").cast("bigint").alias("last_change_id"),
            col("changed_at").cast("timestamp_ntz"),
            is_delete.alias("deleted"),
        )
        self._table.merge(redact_table(latest_df))

    def read(self) -> DataFrame:
        """Return the current rows with ``last_change_id``, which is null for rows unchanged since the snapshot."""
        return self._table.read().filter("NOT deleted").drop("changed_at", "deleted")
