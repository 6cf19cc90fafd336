"""Table-level redaction. Each operator is a projection, so it needs no shuffle and supports streaming DataFrames."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, size, sort_array, when
from pyspark.sql.types import StringType, StructField

from veilframe.functions.json_documents import redact_document, redact_json
from veilframe.functions.quoting import column, sql_name, sql_string
from veilframe.functions.rules import RULES, Rule
from veilframe.functions.text import redact_text, trace_redaction
from veilframe.functions.values import TEXT_TYPES, is_masked_by_name, mask, redact_value

Toggle = bool | str | None

# Setting values that enable redaction (case-insensitive).
_TRUTHY_VALUES = ("on", "true", "1", "yes")


def is_enabled(toggle: Toggle) -> bool:
    """Return whether a boolean or string setting enables redaction."""
    return str(toggle).lower() in _TRUTHY_VALUES


def redact_table(df: DataFrame, json_columns: Collection[str] = ()) -> DataFrame:
    """Redact every column based on its name and type. ``json_columns`` are parsed and redacted as JSON."""
    if invalid_cols := sorted(set(json_columns) - set(text_columns(df))):
        raise ValueError(
            f"JSON columns must be text columns of the table: {invalid_cols}"
        )

    def redact_column(value: Column, field: StructField) -> Column:
        if field.name in json_columns and not is_masked_by_name(
            field.name, field.dataType
        ):
            return redact_json(value)
        return redact_value(value, field.dataType, field.name)

    return _map_columns(df, redact_column)


def redact_if(
    df: DataFrame, toggle: Toggle = None, json_columns: Collection[str] = ()
) -> DataFrame:
    """Apply :func:`redact_table` if ``toggle`` is enabled. It is disabled by default."""
    return redact_table(df, json_columns) if is_enabled(toggle) else df


def mask_secret_columns(df: DataFrame) -> DataFrame:
    """Mask columns whose names indicate secrets. Other columns are unchanged, regardless of their contents."""

    def mask_if_secret(value: Column, field: StructField) -> Column:
        return (
            mask(value, field.dataType)
            if is_masked_by_name(field.name, field.dataType)
            else value
        )

    return _map_columns(df, mask_if_secret)


def redact_and_count(
    df: DataFrame, text_col: str, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Apply ``rules`` to one text column and add ``matches``, the number of replacements."""
    traced_df = df.withColumn("_trace", trace_redaction(column(text_col), rules))
    return traced_df.withColumns(
        {text_col: col("_trace.text"), "matches": size("_trace.removed")}
    ).drop("_trace")


def redact_and_flag(df: DataFrame, text_col: str) -> DataFrame:
    """Redact one text column and add a ``changed`` flag indicating whether the value was modified."""
    redacted_df = df.withColumn("_redacted", redact_text(column(text_col)))
    is_changed = ~col("_redacted").eqNullSafe(column(text_col))
    return redacted_df.withColumns(
        {text_col: col("_redacted"), "changed": is_changed}
    ).drop("_redacted")


def redact_json_column(df: DataFrame, json_col: str) -> DataFrame:
    """Redact one JSON string column and add ``is_json`` and ``text_values``, its sorted strings after redaction."""
    decoded_df = df.withColumn("_document", redact_document(column(json_col)))
    output_cols = {
        json_col: col("_document.text"),
        "is_json": col("_document.is_json"),
        "text_values": sort_array("_document.strings"),
    }
    return decoded_df.withColumns(output_cols).drop("_document")


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the top-level text columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, TEXT_TYPES)]


def redacted_cells(df: DataFrame) -> DataFrame:
    """Unpivot the text columns into one row per non-null value, with ``column_name`` and the redacted ``value``."""
    stack_args = [
        f"{sql_string(name)}, {is_masked_by_name(name, StringType())}, {sql_name(name)} COLLATE UTF8_BINARY"
        for name in text_columns(df)
    ] or ["'', false, CAST(NULL AS STRING)"]
    unpivoted_df = df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, secret, raw)"
    )
    raw_value = col("raw")
    redacted_value = when(col("secret"), mask(raw_value, StringType())).otherwise(
        redact_text(raw_value)
    )
    return unpivoted_df.filter(raw_value.isNotNull()).select(
        "column_name", redacted_value.alias("value")
    )


def _map_columns(
    df: DataFrame, transform_fn: Callable[[Column, StructField], Column]
) -> DataFrame:
    """Transform every column, referencing each by position because query results can have duplicate column names."""
    positional_names = [f"_{i}" for i in range(len(df.schema))]
    output_cols = [
        transform_fn(col(name), field).alias(field.name)
        for name, field in zip(positional_names, df.schema)
    ]
    return df.toDF(*positional_names).select(*output_cols)
