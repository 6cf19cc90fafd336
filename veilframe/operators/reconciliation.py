"""Reconcile a previously shared redacted copy with the current source table."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, expr, struct, to_json, when
from pyspark.sql.types import MapType, StructField, VariantType

from veilframe.functions.quoting import column
from veilframe.functions.values import contains_type
from veilframe.operators.redaction import Toggle, redact_if
from veilframe.sources.json_lines import to_json_compatible


def reconcile(
    source_df: DataFrame,
    copy_df: DataFrame,
    key_cols: Sequence[str],
    redact: Toggle = True,
    json_columns: Collection[str] = (),
) -> DataFrame:
    """Return the key columns, a ``finding`` and the ``stale_columns`` for each mismatch. Neither input is modified.

    A key is ``missing`` if it is only in the source, ``lingering`` if it is only in the copy, and ``stale`` if a redacted
    value differs; changes hidden by redaction are ignored. Keys must be unique on each side, and comparisons are null-safe.
    Disable ``redact`` for an already redacted source, such as a mirror, because redaction is not always idempotent.
    """
    current_df = redact_if(source_df, redact, json_columns)
    if missing_cols := [
        name for name in current_df.columns if name not in copy_df.columns
    ]:
        raise ValueError(f"The copy lacks columns of the source: {missing_cols}")
    value_cols = [name for name in current_df.columns if name not in key_cols]

    def to_key_value_structs(df: DataFrame, side: str) -> DataFrame:
        values = struct(
            *[
                _to_comparable(df.schema[name]).alias(f"_{i}")
                for i, name in enumerate(value_cols)
            ]
        )
        return df.select(
            struct(*map(column, key_cols)).alias("key"), values.alias(side)
        )

    changed_names = [
        when(expr(f"NOT now._{i} <=> shared._{i}"), name)
        for i, name in enumerate(value_cols)
    ]
    finding = expr(
        "CASE WHEN shared IS NULL THEN 'missing' WHEN now IS NULL THEN 'lingering' ELSE 'stale' END"
    )
    stale_cols = (
        when(finding == "stale", array_compact(array(*changed_names)))
        .otherwise(array())
        .cast("array<string>")
    )
    joined_df = to_key_value_structs(current_df, "now").join(
        to_key_value_structs(copy_df, "shared"), "key", "full"
    )
    findings_df = joined_df.select(
        "key.*", finding.alias("finding"), stale_cols.alias("stale_columns")
    )
    return findings_df.filter("finding != 'stale' OR size(stale_columns) > 0")


def _to_comparable(field: StructField) -> Column:
    """Serialize the column to JSON if it contains maps or variants, which Spark cannot compare directly."""
    if contains_type(field.dataType, (MapType, VariantType)):
        return to_json(to_json_compatible(column(field.name), field.dataType))
    return column(field.name)
