"""Fallback parser for the rare JSON that is too deeply nested or too large for Spark and ``json_text``.

Python's standard decoder parses the values. This module only adds offset tracking and an explicit
stack in place of recursion, so parsing takes linear time at any depth or size and preserves the
original formatting of values.
"""

import json
import math
import re
import sys
from collections.abc import Collection, Mapping
from contextlib import suppress

from pyspark import cloudpickle
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from awardlake.functions.json_text import (
    BAD_JSON,
    NOT_ARRAY,
    NOT_OBJECT,
    MAX_REGEX_DEPTH,
    MAX_SAFE_BYTES,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MEMBERS_TYPE = "ARRAY<STRUCT<key: STRING, kind: STRING, text: STRING>>"
RECORD_TYPE = (
    f"STRUCT<error_type: STRING, members: {_MEMBERS_TYPE}, labels: ARRAY<STRING>>"
)
FILE_TYPE = f"STRUCT<problem: STRING, elements: ARRAY<STRUCT<text: STRING, members: {_MEMBERS_TYPE}>>>"

_SPACE = re.compile(r"[ \t\r\n]*")
_INTEGER = re.compile(r"-?[0-9]{1,19}")
_CLOSING_BRACKETS = {"[": "]", "{": "}"}
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def _raise_invalid_json(found: object) -> None:
    raise ValueError(f"{found} is not strict JSON")


def _reject_duplicate_keys(pairs: list) -> None:
    if len(dict(pairs)) < len(pairs):
        _raise_invalid_json("A repeated key")


def _consume_delimiter(delimiter: str, text: str, pos: int) -> int:
    pos = _SPACE.match(text, pos).end()
    return (
        _SPACE.match(text, pos + 1).end()
        if text.startswith(delimiter, pos)
        else _raise_invalid_json(text[pos : pos + 1])
    )


def spans(
    text: str, max_depth: float = math.inf
) -> list[tuple[int, int, int, str | None]]:
    """Return ``(start, end, depth, key)`` for each value down to ``max_depth``, in document order.

    Raises ``ValueError`` unless all of ``text`` is strict JSON.
    """
    decode = json.JSONDecoder(
        object_pairs_hook=_reject_duplicate_keys,
        parse_constant=_raise_invalid_json,
        parse_int=len,
        parse_float=len,
    ).raw_decode
    value_spans = []
    stack = []
    pos = _SPACE.match(text).end()
    while True:
        key = end = None
        if stack and text[stack[-1][0]] == "{":
            key, pos = (
                decode(text, pos)
                if text.startswith('"', pos)
                else _raise_invalid_json(text[pos : pos + 1])
            )
            stack[-1][2].append((key, None))
            pos = _consume_delimiter(":", text, pos)
        if len(stack) == max_depth or not text.startswith(("[", "{"), pos):
            with suppress(RecursionError):
                end = decode(text, pos)[1]
        if end:
            value_spans.append((pos, end, len(stack), key))
        else:
            stack.append((pos, key, []))
        pos = _SPACE.match(text, end or pos + 1).end()
        while stack and text.startswith(_CLOSING_BRACKETS[text[stack[-1][0]]], pos):
            (start, key, pairs), end = stack.pop(), pos + 1
            _reject_duplicate_keys(pairs)
            value_spans.append((start, end, len(stack), key))
            pos = _SPACE.match(text, end).end()
        if not stack:
            return (
                sorted(span for span in value_spans if span[2] <= max_depth)
                if pos == len(text)
                else _raise_invalid_json(text[pos])
            )
        if end:
            pos = _consume_delimiter(",", text, pos)


def _split_container(container: str) -> list[tuple[str | None, str]]:
    return [
        (key, container[start:end]) for start, end, _, key in spans(container, 1)[1:]
    ]


def _encode_utf8(text: str) -> bytes:
    """Encode as UTF-8, replacing unpaired surrogates with a question mark as Spark does."""
    return text.encode(errors="replace")


def _parse_members(record: str) -> list[tuple]:
    def parse_member(key: str, value: str) -> tuple:
        kind = _TYPE_BY_FIRST_CHAR.get(value[0], "number")
        return (
            _encode_utf8(key),
            kind,
            (
                None
                if kind == "null"
                else _encode_utf8(json.loads(value) if kind == "string" else value)
            ),
        )

    return [parse_member(*member) for member in _split_container(record)]


def _typed_paths(record: str) -> list[bytes]:
    """Return the type and path of every value in a record, in the format used by ``discovery``."""
    labels, paths = [], [""]
    for start, end, depth, key in spans(record)[1:]:
        segment = "~*" if key is None else key.replace("~", "~0").replace("/", "~1")
        paths[depth:] = [f"{paths[depth - 1]}/{segment}"]
        is_integer = (
            _INTEGER.fullmatch(record, start, end)
            and -(2**63) <= int(record[start:end]) < 2**63
        )
        labels.append(
            _encode_utf8(
                _TYPE_BY_FIRST_CHAR.get(
                    record[start], "integer" if is_integer else "number"
                )
                + paths[depth]
            )
        )
    return labels


def record_error(text: str) -> str | None:
    """Return an error code if ``text`` is not a strict JSON object, else None."""
    try:
        return None if text[spans(text, 0)[0][0]] == "{" else NOT_OBJECT
    except ValueError:
        return BAD_JSON


def read_record(text: str, with_labels: bool = False) -> tuple:
    """Parse a record into a ``RECORD_TYPE`` tuple, with string members unquoted and other values verbatim."""
    if error := record_error(text):
        return error, None, None
    return None, _parse_members(text), _typed_paths(text) if with_labels else None


def read_file(text: str) -> tuple:
    """Parse a JSON array into a ``FILE_TYPE`` tuple.

    An element's ``text`` is set only for objects, and its ``members`` only if it may exceed Spark's limits.
    """

    def parse_element(value: str) -> tuple:
        if not value.startswith("{"):
            return None, None
        is_within_limits = (
            len(value) <= MAX_SAFE_BYTES
            and value.count("{") + value.count("[") <= MAX_REGEX_DEPTH
        )
        return value, None if is_within_limits else _parse_members(value)

    try:
        elements = _split_container(text)
    except ValueError:
        return BAD_JSON, None
    return (
        (None, [parse_element(value) for _, value in elements])
        if text.lstrip()[0] == "["
        else (NOT_ARRAY, None)
    )


def _serialize_object(members: Mapping[str, str]) -> str:
    return (
        "{"
        + ",".join(f"{json.dumps(key)}:{value}" for key, value in members.items())
        + "}"
    )


def without_keys(record: str, keys: Collection[str]) -> str:
    return _serialize_object(
        {key: value for key, value in _split_container(record) if key not in keys}
    )


def _conform_to_type(value: str, data_type: DataType) -> str:
    if value == "null" or value.startswith('"'):
        return value
    if isinstance(data_type, StringType):
        return json.dumps(value)
    if isinstance(data_type, ArrayType):
        return (
            "["
            + ",".join(
                _conform_to_type(child, data_type.elementType)
                for _, child in _split_container(value)
            )
            + "]"
        )
    if isinstance(data_type, MapType):
        return _serialize_object(
            {
                key: _conform_to_type(child, data_type.valueType)
                for key, child in _split_container(value)
            }
        )
    if isinstance(data_type, StructType):
        return fitted_record(
            value, {field.name: (field.name, field.dataType) for field in data_type}
        )
    return value


def fitted_record(text: str, columns: Mapping[str, tuple[str, DataType]]) -> str | None:
    """Conform a record to a schema for Spark's JSON reader, or return None if the record is invalid.

    ``columns`` maps each key to its column name and type. Values of string columns are quoted, so
    the reader never has to parse their nested content.
    """
    if record_error(text):
        return None
    column_values = (
        (columns.get(_encode_utf8(key).decode()), value)
        for key, value in _split_container(text)
    )
    return _serialize_object(
        {
            column[0]: _conform_to_type(value, column[1])
            for column, value in column_values
            if column
        }
    )
