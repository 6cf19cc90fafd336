"""Column functions for JSON strings whose schema varies from row to row.

A string counts as JSON only if it is exactly one strictly valid value, at any nesting depth. For duplicate keys, the
last value is used.
"""

from collections.abc import Callable, Sequence
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    btrim,
    coalesce,
    concat_ws,
    get,
    lit,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from veilframe.functions import json_decoding
from veilframe.functions.json_decoding import map_documents
from veilframe.functions.rules import SECRET_MARKER, SECRET_NAME_REGEX
from veilframe.functions.text import redact_text

cloudpickle.register_pickle_by_value(json_decoding)

_STRING_LIST_TYPE = pa.list_(pa.string())
_SPLIT_DOCUMENT_TYPE = pa.struct(
    {"frame": _STRING_LIST_TYPE, "strings": _STRING_LIST_TYPE}
)
_PATH_TYPE = pa.struct(
    {
        "depth": pa.int32(),
        "step": pa.int32(),
        "json_type": pa.string(),
        "occurrences": pa.int64(),
    }
)
_OUTLINE_TYPE = pa.struct({"names": _STRING_LIST_TYPE, "paths": pa.list_(_PATH_TYPE)})
_MEMBERS_TYPE = pa.list_(pa.struct({"json_type": pa.string(), "text": pa.string()}))


def _apply_json_udf(
    text: Column, convert: Callable[[object], object], result_type: pa.DataType
) -> Column:
    def decode_json(texts: pa.Array) -> pa.Array:
        return map_documents(texts, convert, result_type)

    return arrow_udf(decode_json, from_arrow_type(result_type))(text)


def redact_document(text: Column) -> Column:
    """Redact JSON by key and by content, returning ``struct<is_json, text, strings>``.

    Non-empty scalars under secret-named keys are masked, other strings go through the text rules, and keys are kept.
    ``strings`` lists the redacted string values. Invalid JSON is redacted as plain text.
    """
    split_document = partial(
        json_decoding.split_at_strings,
        secret_name=SECRET_NAME_REGEX,
        mask=SECRET_MARKER,
    )
    parts = _apply_json_udf(text, split_document, _SPLIT_DOCUMENT_TYPE)
    strings = transform(
        coalesce(parts["strings"], array(text)), lambda value: redact_text(value)
    )

    def to_json_string(value: Column) -> Column:
        return when(value.isNotNull(), btrim(to_json(array(value)), lit("[]")))

    def reassemble(redacted: Column) -> Column:
        fragments = redacted["frame"]
        values = redacted["strings"]
        chunks = zip_with(
            fragments,
            values,
            lambda fragment, value: concat_ws("", fragment, to_json_string(value)),
        )
        return struct(
            fragments.isNotNull().alias("is_json"),
            coalesce(array_join(chunks, ""), get(values, 0)).alias("text"),
            when(fragments.isNotNull(), values).alias("strings"),
        )

    # Wrap the strings in a single-element array so the rules are evaluated once, however often the result is used.
    return transform(
        array(struct(parts["frame"].alias("frame"), strings.alias("strings"))),
        reassemble,
    )[0]


def redact_json(text: Column) -> Column:
    """Return the ``text`` field of :func:`redact_document`."""
    return redact_document(text)["text"]


def json_outline(text: Column) -> Column:
    """Summarize JSON as ``struct<names, paths: array<struct<depth, step, json_type, occurrences>>>``.

    Returns null for invalid JSON.
    """
    return _apply_json_udf(text, json_decoding.outline, _OUTLINE_TYPE)


def json_member_names(text: Column) -> Column:
    """Return the distinct object keys at any depth, or null for invalid JSON."""
    return _apply_json_udf(text, json_decoding.member_names, _STRING_LIST_TYPE)


def extract_json_members(text: Column, paths: Sequence[Sequence[str]]) -> Column:
    """Return one ``struct<json_type, text>`` per path (null if missing), or null if the text is not a JSON object."""
    return _apply_json_udf(
        text, partial(json_decoding.pick_members, paths=paths), _MEMBERS_TYPE
    )
