"""JSON Lines serialization. Nulls are preserved, and types with no JSON equivalent are encoded as strings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_format,
    from_json,
    instr,
    json_object_keys,
    lit,
    rpad,
    size,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    YearMonthIntervalType,
)

from veilframe.functions.values import contains_type, map_fields
from veilframe.sources.replacement import CURRENT_PARTITION, replacing

_STRING_ENCODED_TYPES = (
    DecimalType,
    BinaryType,
    DateType,
    TimestampType,
    TimestampNTZType,
    DayTimeIntervalType,
    YearMonthIntervalType,
)


def to_json_compatible(value: Column, data_type: DataType) -> Column:
    """Recursively convert decimals, binary values (as hex), dates, timestamps and intervals to strings."""
    if not contains_type(data_type, _STRING_ENCODED_TYPES):
        return value
    if isinstance(data_type, StructType):
        return map_fields(
            value,
            data_type,
            lambda item, field: to_json_compatible(item, field.dataType),
        )
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: to_json_compatible(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return transform_values(
            value,
            lambda _, map_value: to_json_compatible(map_value, data_type.valueType),
        )
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, TimestampNTZType):
        return _format_timestamp(value)
    if isinstance(data_type, TimestampType):
        return concat(_format_timestamp(value), date_format(value, "xxx"))
    return value.cast("string")


def json_type(data_type: DataType) -> DataType:
    """Return the data type for reading back values encoded by :func:`to_json_compatible`."""
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(field.name, json_type(field.dataType)) for field in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(json_type(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(StringType(), json_type(data_type.valueType))
    return StringType() if isinstance(data_type, _STRING_ENCODED_TYPES) else data_type


def with_json_column(df: DataFrame) -> DataFrame:
    """Serialize each row into a ``json`` column, followed by the original columns renamed to ``_0``, ``_1``, etc."""
    aliases = [f"_{index}" for index in range(len(df.schema))]
    json_cols = [
        to_json_compatible(col(alias), field.dataType).alias(field.name)
        for alias, field in zip(aliases, df.schema)
    ]
    return df.toDF(*aliases).select(
        to_json(struct(*json_cols), {"ignoreNullFields": "false"}).alias("json"),
        *aliases,
    )


def to_json_rows(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON object in a single ``json`` column, preserving column order."""
    return with_json_column(df).select("json")


def write_json_lines(df: DataFrame, target: str) -> str:
    """Write UTF-8 JSON Lines files, replacing the previous export at ``target``, and return the output directory."""
    with replacing(df.sparkSession, target) as staging_dir:
        to_json_rows(df).write.text(f"{staging_dir}/{CURRENT_PARTITION}")
    return f"{target}/{CURRENT_PARTITION}"


def read_json_lines(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """Read the current export of a table with ``schema``, adding each line's JSON key count as ``member_count``."""
    lines_df = spark.read.text(f"{target}/{CURRENT_PARTITION}")
    parsed_row = from_json("value", json_type(schema), {"mode": "FAILFAST"})
    parsed_df = lines_df.select(
        parsed_row.alias("row"), size(json_object_keys("value")).alias("member_count")
    )
    return parsed_df.select("row.*", "member_count")


def _format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS``, with six fractional digits unless they are all zero."""
    text = timestamp.cast("string")
    return when(
        text.contains("."), rpad(text, instr(text, ".") + 6, lit("0"))
    ).otherwise(text)
