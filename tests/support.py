"""Test helpers: table builders, result comparisons and a pure-Python reference for the JSON parsing rules."""

import base64
import json
import re
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from awardlake.sources.tables import SCHEMAS

TIMESTAMP_TYPE = pa.timestamp("us")
STRING_TYPE = pa.string()
RECORD_TYPE = pa.struct(
    {"record_id": STRING_TYPE, "arrived_at": TIMESTAMP_TYPE, "data": STRING_TYPE}
)

ARROW_SCHEMAS = {
    "source_files": {
        "file_path": STRING_TYPE,
        "modified_at": TIMESTAMP_TYPE,
        "content": STRING_TYPE,
    },
    "stream_messages": {
        "sequence_number": pa.int64(),
        "partition_key": STRING_TYPE,
        "arrived_at": TIMESTAMP_TYPE,
        "payload": STRING_TYPE,
    },
    "transform_requests": {
        "invocation_id": STRING_TYPE,
        "invoked_at": TIMESTAMP_TYPE,
        "records": pa.list_(RECORD_TYPE),
    },
    "failed_records": {
        "record_id": STRING_TYPE,
        "error_type": STRING_TYPE,
        "attempts_made": pa.int32(),
        "arrived_at": TIMESTAMP_TYPE,
        "failed_at": TIMESTAMP_TYPE,
        "error_message": STRING_TYPE,
        "data": STRING_TYPE,
    },
    "raw_lines": {
        "file_name": STRING_TYPE,
        "line_number": pa.int32(),
        "processing_date": STRING_TYPE,
        "line": STRING_TYPE,
    },
    "laureates": {
        "laureate_id": pa.int64(),
        "year": STRING_TYPE,
        "category": STRING_TYPE,
        "full_name": STRING_TYPE,
        "sex": STRING_TYPE,
        "birth_date": STRING_TYPE,
        "birth_country": STRING_TYPE,
        "prize_share": STRING_TYPE,
        "motivation": STRING_TYPE,
        "processing_date": STRING_TYPE,
    },
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def b64(text: str) -> str:
    return base64.b64encode(text.encode()).decode()


def make_laureate(**values) -> dict:
    return {"processing_date": "2025-03-01", **values}


def make_arrow_table(name: str, rows) -> pa.Table:
    """Build an Arrow table from tuples in column order, or from dicts (missing columns become null)."""
    columns = ARROW_SCHEMAS[name]
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(columns))


def write_tables(folder: Path, **tables) -> str:
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def add_table_file(folder: Path, name: str, rows) -> None:
    """Atomically add a Parquet file to the table's directory."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(exist_ok=True)
    temp_file = folder / f"draft-{uuid.uuid4().hex}"
    pq.write_table(make_arrow_table(name, rows), temp_file)
    temp_file.rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def make_df(spark, name: str, rows) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, rows), StructType.fromDDL(SCHEMAS[name])
    )


def table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def list_data_files(folder: Path) -> list[Path]:
    """List the part files visible to readers, skipping underscore-prefixed directories."""
    return sorted(
        file
        for file in folder.rglob("part-*")
        if "/_" not in f"/{file.relative_to(folder)}"
    )


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset for order-independent comparison, rounding floats to 9 decimal places."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as conn:
        for name in ARROW_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(sql)
        assert result_df.columns == expected.columns
        assert to_multiset(result_df) == to_multiset(expected.fetchall())


@contextmanager
def crash_after(owner, name: str, calls: int):
    """Simulate a killed job and assert that the block crashes.

    Patches ``owner.name`` so that every call after the first ``calls`` raises ``SystemExit``.
    """
    original = getattr(owner, name)
    call_counter = count()

    def call_or_crash(*args, **kwargs):
        if next(call_counter) >= calls:
            raise SystemExit("killed")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        SystemExit, match="killed"
    ):
        patch.setattr(owner, name, call_or_crash)
        yield


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), mode)


class Number(str):
    """A JSON number that preserves its source text."""


def _reject_duplicate_keys(pairs):
    if len(dict(pairs)) < len(pairs):
        raise ValueError("a key is repeated")
    return dict(pairs)


def _reject_constants(name):
    raise ValueError(f"{name} is not JSON")


STRICT_DECODER = json.JSONDecoder(
    object_pairs_hook=_reject_duplicate_keys,
    parse_constant=_reject_constants,
    parse_float=Number,
    parse_int=Number,
)


def get_record_error(text: str) -> str | None:
    try:
        return None if isinstance(STRICT_DECODER.decode(text), dict) else "not_object"
    except ValueError:
        return "bad_json"


def get_base64_record_error(data: str | None) -> str | None:
    unwrapped = None if data is None else data.replace("\r", "").replace("\n", "")
    base64_pattern = "([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?"
    if unwrapped is None or not re.fullmatch(base64_pattern, unwrapped):
        return "bad_base64"
    try:
        return get_record_error(base64.b64decode(unwrapped).decode())
    except UnicodeDecodeError:
        return "bad_utf8"


def split_json_children(text: str) -> list[str]:
    """Return the raw text of a strict JSON array's elements, or of an object's alternating keys and values."""
    children, text = [], text.strip()[1:-1]
    while text := text.lstrip(" \t\r\n,:"):
        end = STRICT_DECODER.raw_decode(text)[1]
        children.append(text[:end])
        text = text[end:]
    return children


def get_field_text(record: str, key: str) -> str | None:
    """Return a top-level field as text: strings unquoted, other values verbatim, None if null or missing."""
    parts = split_json_children(record)
    raw_value = dict(zip(map(json.loads, parts[::2]), parts[1::2])).get(key, "null")
    return (
        json.loads(raw_value)
        if raw_value == "null" or raw_value.startswith('"')
        else raw_value
    )


def parse_file_records(content: str) -> list[tuple[int, str]]:
    """Return the index and raw text of each object in a strict JSON array."""
    if get_record_error(content) == "bad_json" or not content.lstrip().startswith("["):
        return []
    return [
        (index, text)
        for index, text in enumerate(split_json_children(content))
        if text.startswith("{")
    ]
