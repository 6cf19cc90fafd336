"""Redaction of typed columns. The schema is traversed once, when the query plan is built."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    collate,
    concat,
    concat_ws,
    exists,
    flatten,
    format_string,
    from_json,
    greatest,
    lit,
    map_entries,
    map_from_arrays,
    map_keys,
    map_values,
    parse_json,
    struct,
    to_json,
    transform_values,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    CharType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VarcharType,
    VariantType,
)

from veilframe.functions.json_documents import redact_json
from veilframe.functions.rules import MARKER_PREFIX, SECRET_MARKER, SECRET_NAME_REGEX
from veilframe.functions.text import is_secret_name, redact_text

TEXT_TYPES = (StringType, CharType, VarcharType)

# Name-based masking does not apply to date, time or complex types.
_MASKABLE_TYPES = (*TEXT_TYPES, NumericType, BooleanType, BinaryType)


def is_masked_by_name(name: str, data_type: DataType) -> bool:
    """Return whether a column or field with this name and type is masked regardless of its content."""
    return (
        isinstance(data_type, _MASKABLE_TYPES)
        and SECRET_NAME_REGEX.search(name) is not None
    )


def mask(value: Column, data_type: DataType) -> Column:
    """Return a string column with values replaced by the secret marker, preserving nulls and empty strings."""
    if isinstance(data_type, TEXT_TYPES):
        text = _to_plain_string(value, data_type)
        return when(text != "", SECRET_MARKER).otherwise(text)
    return when(value.isNotNull(), SECRET_MARKER)


def contains_type(data_type: DataType, target_types: type | tuple[type, ...]) -> bool:
    """Return whether the type, or any nested field, array element or map value type, matches ``target_types``."""
    if isinstance(data_type, target_types):
        return True
    if isinstance(data_type, StructType):
        return any(contains_type(field.dataType, target_types) for field in data_type)
    if isinstance(data_type, ArrayType):
        return contains_type(data_type.elementType, target_types)
    return isinstance(data_type, MapType) and contains_type(
        data_type.valueType, target_types
    )


def map_fields(
    value: Column,
    schema: StructType,
    transform: Callable[[Column, StructField], Column],
) -> Column:
    """Apply ``transform`` to each struct field. Preserves null structs and supports duplicate field names."""
    fields = [
        transform(col, field).alias(field.name) for col, field in _fields(value, schema)
    ]
    return when(value.isNotNull(), struct(*fields))


def redact_value(value: Column, data_type: DataType, name: str = "") -> Column:
    """Recursively mask values whose names indicate a secret and apply the text rules to all other strings.

    Structure, order, nulls and map keys are preserved. Array elements do not inherit the array's name. All values in
    a map share one type, so a non-string value whose key indicates a secret is set to null.
    """
    if is_masked_by_name(name, data_type):
        return mask(value, data_type)
    if isinstance(data_type, TEXT_TYPES):
        return redact_text(_to_plain_string(value, data_type))
    if isinstance(data_type, StructType):
        return map_fields(
            value,
            data_type,
            lambda col, field: redact_value(col, field.dataType, field.name),
        )
    if contains_type(data_type, VariantType):
        variants_json = _variants_as_json(
            value, data_type, lit(SECRET_NAME_REGEX.search(name) is not None)
        )
        return _merge_redacted_variants(
            value, data_type, name, parse_json(redact_json(variants_json))
        )
    if isinstance(data_type, ArrayType) and contains_type(
        data_type, (*TEXT_TYPES, StructType, MapType)
    ):
        return F.transform(
            value, lambda element: redact_value(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return transform_values(
            value, lambda key, map_value: _redact_map_entry(key, map_value, data_type)
        )
    return value


def redact_typed_json(text: Column, schema: StructType) -> Column:
    """Redact JSON objects with a known schema entirely in the JVM.

    Null fields and fields not in the schema are dropped. Corrupt records are redacted as plain text, or fully masked
    if they contain a secret keyword, because the text rules do not parse JSON fields.
    """
    parse_schema = StructType([*schema, StructField("_misfit", StringType())])
    parsed = from_json(
        text,
        parse_schema,
        {"columnNameOfCorruptRecord": "_misfit", "allowSingleQuotes": "false"},
    )

    def redact_document(document: Column) -> Column:
        return when(
            document["_misfit"].isNull(), to_json(redact_value(document, schema))
        )

    fallback = when(is_secret_name(text), SECRET_MARKER).otherwise(redact_text(text))
    # Wrap the document in a single-element array so it is parsed once rather than once per field.
    return coalesce(F.transform(array(parsed), redact_document)[0], fallback)


def contains_marker(value: Column, data_type: DataType) -> Column:
    """Check all strings in the value, except map keys, for a redaction marker. Treat a null result as false."""
    if not contains_type(data_type, (*TEXT_TYPES, VariantType)):
        return lit(False)
    if isinstance(data_type, StructType):
        return greatest(
            lit(False),
            *[
                contains_marker(value[field.name], field.dataType)
                for field in data_type
            ],
        )
    if isinstance(data_type, ArrayType):
        return exists(
            value, lambda element: contains_marker(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return contains_marker(map_values(value), ArrayType(data_type.valueType))
    return value.cast("string").contains(MARKER_PREFIX)


def texts_by_path(value: Column, data_type: DataType, path: str) -> dict[str, Column]:
    """Map each string-typed path in the schema to an array column of the non-null strings at that path.

    Paths use ``.name`` for struct fields, ``[]`` for array elements and ``{}`` for map values.
    """

    def traverse(values: Column, data_type: DataType, path: str) -> dict[str, Column]:
        values = array_compact(values)
        if isinstance(data_type, StructType):
            children = [
                traverse(values[field.name], field.dataType, f"{path}.{field.name}")
                for field in data_type
            ]
            return {
                leaf_path: texts
                for child in children
                for leaf_path, texts in child.items()
            }
        if isinstance(data_type, ArrayType):
            return traverse(flatten(values), data_type.elementType, path + "[]")
        if isinstance(data_type, MapType):
            return traverse(
                flatten(F.transform(values, map_values)),
                data_type.valueType,
                path + "{}",
            )
        return {path: values} if isinstance(data_type, TEXT_TYPES) else {}

    return traverse(array(value), data_type, path)


def _to_plain_string(text: Column, data_type: DataType) -> Column:
    """Cast to a string with no length limit or custom collation. The rules handle case sensitivity themselves."""
    return (
        text
        if data_type == StringType()
        else collate(text.cast("string"), "UTF8_BINARY")
    )


def _redact_map_entry(key: Column, value: Column, map_type: MapType) -> Column:
    redacted = redact_value(value, map_type.valueType)
    if not (
        isinstance(map_type.keyType, TEXT_TYPES)
        and isinstance(map_type.valueType, _MASKABLE_TYPES)
    ):
        return redacted
    masked = (
        mask(value, map_type.valueType)
        if isinstance(map_type.valueType, TEXT_TYPES)
        else lit(None)
    )
    return when(
        is_secret_name(_to_plain_string(key, map_type.keyType)), masked
    ).otherwise(redacted)


def _fields(value: Column, schema: StructType) -> list[tuple[Column, StructField]]:
    names = schema.names
    if len({name.lower() for name in names}) < len(names):
        names = [f"_{index}" for index in range(len(schema))]
        value = value.cast(
            StructType(
                [
                    StructField(name, field.dataType)
                    for name, field in zip(names, schema)
                ]
            )
        )
    return [(value[name], field) for name, field in zip(names, schema)]


def _variants_as_json(value: Column, data_type: DataType, is_secret: Column) -> Column:
    """Serialize only the variants in a value, as nested JSON arrays.

    Each variant is wrapped under the key ``secret`` if its name indicates a secret, or ``value`` otherwise.
    Variants are redacted in Python, which Spark cannot call per element of an array or map.
    """
    if isinstance(data_type, VariantType):
        wrapper_key = when(is_secret, "secret").otherwise("value")
        return format_string('{"%s":%s}', wrapper_key, to_json(value))
    if not contains_type(data_type, VariantType):
        return lit("null")
    if isinstance(data_type, ArrayType):
        parts = F.transform(
            value,
            lambda element: _variants_as_json(
                element, data_type.elementType, lit(False)
            ),
        )
    elif isinstance(data_type, MapType):

        def serialize_entry(entry: Column) -> Column:
            key = _to_plain_string(entry["key"], data_type.keyType)
            return _variants_as_json(
                entry["value"], data_type.valueType, is_secret_name(key)
            )

        parts = F.transform(map_entries(value), serialize_entry)
    else:
        fields = _fields(value, data_type)
        parts = array(
            *[
                _variants_as_json(col, f.dataType, is_secret_name(lit(f.name)))
                for col, f in fields
            ]
        )
    return concat(lit("["), concat_ws(",", parts), lit("]"))


def _merge_redacted_variants(
    value: Column, data_type: DataType, name: str, redacted: Column
) -> Column:
    """Merge the redacted output of :func:`_variants_as_json` back into the value and redact its other fields."""
    if not contains_type(data_type, VariantType):
        return redact_value(value, data_type, name)
    if isinstance(data_type, VariantType):
        return when(
            value.isNotNull(), map_values(redacted.cast("map<string, variant>"))[0]
        )
    parts = redacted.cast("array<variant>")
    if isinstance(data_type, ArrayType):
        return zip_with(
            value,
            parts,
            lambda item, part: _merge_redacted_variants(
                item, data_type.elementType, "", part
            ),
        )
    if isinstance(data_type, MapType):
        merged_values = _merge_redacted_variants(
            map_values(value), ArrayType(data_type.valueType), "", redacted
        )
        return map_from_arrays(map_keys(value), merged_values)
    indices = iter(range(len(data_type)))
    return map_fields(
        value,
        data_type,
        lambda col, f: _merge_redacted_variants(
            col, f.dataType, f.name, parts[next(indices)]
        ),
    )
