"""Strict parsing of JSON with an unknown schema, run in Python workers.

Spark's built-in parsers accept trailing text, reject duplicate keys and reformat numbers. These helpers only parse
documents; text redaction, type checks and aggregation stay in Spark expressions. The module depends only on the
standard library and Arrow, and is pickled by value for the workers.
"""

import hashlib
import json
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa

_ARRAY_STEP, _ROOT_STEP = -1, -2
_PATH_BYTES_PER_BATCH = 4 << 20

_WHITESPACE = re.compile(r"[ \t\n\r]*")
_CONTAINERS = {"{": dict, "[": list}
_CLOSING_BRACKETS = {dict: "}", list: "]"}
_SURROGATE_ESCAPE = re.compile(r"\\u[dD][89a-fA-F]")
_ESCAPE = re.compile(
    r"(\\u[dD][89abAB]..\\u[dD][c-fC-F]..|\\\\)|\\u[dD][89a-fA-F][0-9a-fA-F]{2}"
)


class RawJson(str):
    """JSON text that is serialized verbatim. Numbers are kept in this form to avoid overflow and reformatting."""


_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    RawJson: "number",
    bool: "boolean",
    type(None): "null",
}
_COMMA = RawJson(",")
_END_OBJECT = RawJson("}")
_END_ARRAY = RawJson("]")


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def map_documents(
    texts: pa.Array, convert: Callable[[object], object], result_type: pa.DataType
) -> pa.Array:
    """Parse each string and apply ``convert``. Strings that are not exactly one valid JSON value map to null."""
    decoder = json.JSONDecoder(
        parse_int=RawJson, parse_float=RawJson, parse_constant=_reject_constant
    )

    def decode(text: str) -> object:
        try:
            return decoder.decode(text)
        except RecursionError:
            return decode_iteratively(text, decoder)

    def decode_and_convert(text: str | None) -> object:
        if text is None:
            return None
        if _SURROGATE_ESCAPE.search(text):
            # Unpaired surrogates cannot be encoded as UTF-8, so substitute the replacement character.
            text = _ESCAPE.sub(
                lambda match: match[1] or "\N{REPLACEMENT CHARACTER}", text
            )
        try:
            document = decode(text)
        except ValueError:
            return None
        return convert(document)

    return pa.array(
        [decode_and_convert(text) for text in texts.to_pylist()], result_type
    )


def decode_iteratively(text: str, decoder: json.JSONDecoder) -> object:
    """Parse JSON like ``decoder.decode``, but with no depth limit. ``decoder`` only handles keys and scalars."""

    def consume(token: str, pos: int) -> int:
        pos = _WHITESPACE.match(text, pos).end()
        if not text.startswith(token, pos):
            raise ValueError(f"{token} is missing at {pos}")
        return _WHITESPACE.match(text, pos + len(token)).end()

    stack, pos = [[]], consume("", 0)
    while True:
        parent = stack[-1]
        if type(parent) is dict:
            consume('"', pos)
            name, pos = decoder.raw_decode(text, pos)
            pos = consume(":", pos)
        container_type = _CONTAINERS.get(text[pos : pos + 1])
        value, pos = (
            (container_type(), pos + 1)
            if container_type
            else decoder.raw_decode(text, pos)
        )
        pos = consume("", pos)
        if type(parent) is dict:
            parent[name] = value
        else:
            parent.append(value)
        if container_type:
            stack.append(value)
            if not text.startswith(_CLOSING_BRACKETS[container_type], pos):
                continue
        while len(stack) > 1 and not text.startswith(",", pos):
            pos = consume(_CLOSING_BRACKETS[type(stack.pop())], pos)
        if len(stack) > 1:
            pos = consume(",", pos)
        elif pos < len(text):
            raise ValueError(f"Text follows the value at {pos}")
        else:
            return stack[0][0]


def split_at_strings(
    document: object, secret_name: re.Pattern, mask: str
) -> tuple[list[str], list[str]]:
    """Split a document into the JSON fragments surrounding its string values, and the values themselves.

    Non-empty scalars whose key matches ``secret_name`` are replaced with the string ``mask``.
    """
    fragments = []
    strings = []
    buffer = []
    stack = [document]
    while stack:
        item = stack.pop()
        item_type = type(item)
        if item_type is RawJson:
            buffer.append(item)
        elif item_type is str:
            fragments.append("".join(buffer))
            strings.append(item)
            buffer = []
        elif item_type is dict:
            buffer.append("{")
            parts = []
            for name, value in item.items():
                should_mask = (
                    isinstance(value, (str, bool))
                    and value != ""
                    and secret_name.search(name)
                )
                key_prefix = (
                    f"{',' if parts else ''}{json.encoder.encode_basestring(name)}:"
                )
                parts += (RawJson(key_prefix), mask if should_mask else value)
            stack += (_END_OBJECT, *reversed(parts))
        elif item_type is list:
            buffer.append("[")
            parts = [part for element in item for part in (_COMMA, element)][1:]
            stack += (_END_ARRAY, *reversed(parts))
        else:
            buffer.append(json.dumps(item))
    return [*fragments, "".join(buffer)], strings


def member_names(document: object) -> list[str]:
    """Return the distinct object keys at any depth."""
    names, stack = {}, [document]
    while stack:
        value = stack.pop()
        if isinstance(value, dict):
            names |= dict.fromkeys(value)
            stack += value.values()
        elif isinstance(value, list):
            stack += value
    return list(names)


def outline(document: object) -> tuple[list[str], list[tuple[int, int, str, int]]]:
    """Return a document's distinct keys and its value counts by path and type.

    Paths are listed depth-first and store only their depth and last segment, keeping the output linear in input size.
    """
    name_to_index: dict[str, int] = {}
    paths, stack = [], [(0, _ROOT_STEP, [document])]
    while stack:
        depth, step, values = stack.pop()
        paths += [
            (depth, step, _TYPE_NAMES[py_type], count)
            for py_type, count in Counter(map(type, values)).items()
        ]
        children = defaultdict(list)
        for value in values:
            if isinstance(value, dict):
                for name, member in value.items():
                    children[name_to_index.setdefault(name, len(name_to_index))].append(
                        member
                    )
            elif isinstance(value, list):
                children[_ARRAY_STEP] += value
        stack += [(depth + 1, *entry) for entry in children.items()]
    return list(name_to_index), paths


def spell_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand outlines and their payload ``count`` into rows of ``path, json_type, occurrences, payloads``.

    The full paths of a deeply nested document are far larger than the document, so output batch size is bounded.
    """
    rows, estimated_bytes = [], 0
    for batch in batches:
        for row in (
            row for record in batch.to_pylist() for row in _format_paths(**record)
        ):
            rows.append(row)
            estimated_bytes += len(row["path"]) + 100
            if estimated_bytes > _PATH_BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows)
                rows, estimated_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _format_paths(
    names: Sequence[str], paths: Sequence[Mapping], count: int
) -> Iterator[dict[str, object]]:
    """Yield a row per outline entry. Duplicate path/type pairs add occurrences, but count their payloads only once."""
    segments = {_ROOT_STEP: "$", _ARRAY_STEP: "[]"} | {
        step: f".{name}" for step, name in enumerate(names)
    }
    path, end_offsets, seen = "", [0], set()
    for depth, step, json_type, occurrences in (entry.values() for entry in paths):
        path = path[: end_offsets[depth]] + segments[step]
        end_offsets[depth + 1 :] = [len(path)]
        dedup_key = hashlib.sha256(path.encode()).digest(), json_type
        payload_count = 0 if dedup_key in seen else count
        seen.add(dedup_key)
        yield {
            "path": path,
            "json_type": json_type,
            "occurrences": occurrences * count,
            "payloads": payload_count,
        }


def pick_members(
    document: object, paths: Sequence[Sequence[str]]
) -> list[tuple[str, str | None] | None] | None:
    """Return the JSON type and scalar text at each path (None if missing), or None if the document is not an object."""

    def extract_member(path: Sequence[str]) -> tuple[str, str | None] | None:
        value = document
        for name in path:
            if not isinstance(value, dict) or name not in value:
                return None
            value = value[name]
        text = (
            value
            if isinstance(value, str)
            else json.dumps(value) if isinstance(value, bool) else None
        )
        return _TYPE_NAMES[type(value)], text

    return (
        [extract_member(path) for path in paths] if isinstance(document, dict) else None
    )
