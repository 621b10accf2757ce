"""Test JSON, base64, name, year and timestamp handling against Python reference implementations.

All inputs, including the corrupted ones, are synthetic.
"""

import base64
import json
import random
import re
from collections import Counter
from datetime import timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from awardlake.functions import json_text, times, years
from awardlake.functions.quoting import identifier, literal
from awardlake.functions.text import normalize_name, normalize_name_column
from awardlake.operators import discovery, publishing, records, transform
from tests import support
from tests.odd_tables import (
    BASE64_PAYLOADS,
    VALID_RECORDS,
    INDENTED_RECORD,
    INVALID_RECORDS,
    TIMES,
)
from tests.support import b64, to_multiset

few_large_examples = settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)

json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=3), children, max_size=3),
    max_leaves=6,
)
json_records = st.dictionaries(
    st.sampled_from([*records.KNOWN_KEYS.values(), "Other", ""]), json_values
)


def texts(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text STRING")


def corrupt_texts(originals: list[str], alphabet: str, count: int) -> list[str]:
    """Generate variants of the originals by random character insertion, deletion or truncation."""
    rng, corrupted = random.Random(7), []
    for _ in range(count):
        text = rng.choice(originals)
        offset = rng.randrange(len(text) + 1)
        suffix = rng.choice([text[offset:], text[offset + 1 :], ""])
        corrupted.append(text[:offset] + rng.choice(["", *alphabet]) + suffix)
    return corrupted


def test_both_json_validators_match_strict_parser(spark):
    candidates = [
        *INVALID_RECORDS,
        INDENTED_RECORD,
        *corrupt_texts(VALID_RECORDS, '[]{},:"\\ \t\f0-e.', 3000),
    ]
    validated_df = records.with_record(texts(spark, candidates), "text")
    result_df = validated_df.select(
        "text", "error_type", F.expr(json_text.record_error("text"))
    )
    assert to_multiset(result_df) == to_multiset(
        (text, *[support.get_record_error(text)] * 2) for text in candidates
    )


def test_base64_requires_padding_and_valid_utf8(spark):
    invalid_utf8 = [
        base64.b64encode(raw).decode()
        for raw in (b'{"a":"\xc0\xaf"}', b'{"a":"\xed\xa0\x80"}')
    ]
    candidates = [
        *BASE64_PAYLOADS,
        *invalid_utf8,
        *corrupt_texts([b64(text) for text in VALID_RECORDS], "=\n\r \t-_Aé", 2000),
    ]
    df = texts(spark, candidates).withColumnRenamed("text", "data")
    expected = [(data, support.get_base64_record_error(data)) for data in candidates]
    assert to_multiset(
        transform.decode_and_validate(df).select("data", "error_type")
    ) == to_multiset(expected)
    valid_rows = [(data,) for data, error in expected if error is None]
    assert to_multiset(
        transform.decode_valid_records(df).select("data")
    ) == to_multiset(valid_rows)


@pytest.mark.parametrize(
    "written",
    [
        "1e3",
        "1987.0",
        "-0",
        "0",
        "1.10",
        "1E+2",
        "1e999",
        "12345678901234567890123",
        "[1, 2.0]",
    ],
)
def test_preserves_source_text_of_numbers_and_containers(spark, written):
    text = (
        f'{{"Note": "a \\" {{ b", "Y\\u0065ar" : {written} , "Inner": {{"Year": 1}}}}'
    )
    fields_df = records.with_fields(
        records.filter_valid_records(texts(spark, [text]), "text"), "text", ["year"]
    )
    assert fields_df.select("year").first().year == written


@few_large_examples
@given(
    st.lists(
        st.tuples(json_records, st.booleans(), st.sampled_from([None, 1])), min_size=40
    )
)
def test_extracts_fields_verbatim_from_arbitrary_records(spark, cases):
    payloads = [
        json.dumps(record, ensure_ascii=escaped, indent=indent)
        for record, escaped, indent in cases
    ]
    fields_df = records.with_fields(
        records.filter_valid_records(texts(spark, payloads), "text"), "text"
    )
    keys = records.KNOWN_KEYS.values()
    expected = [
        (text, *[support.get_field_text(text, key) for key in keys])
        for text in payloads
    ]
    assert to_multiset(fields_df.select("text", *records.KNOWN_KEYS)) == to_multiset(
        expected
    )


@few_large_examples
@given(st.lists(st.lists(json_records | json_values, max_size=4), min_size=20))
def test_splits_arbitrary_json_arrays_into_objects(spark, arrays):
    contents = [
        json.dumps(array, indent=index % 2 or None)
        for index, array in enumerate(arrays)
    ]
    files = [(str(index), TIMES[0], content) for index, content in enumerate(contents)]
    records_df = publishing.source_records(
        support.make_df(spark, "source_files", files)
    )
    expected = [
        (path, *record)
        for path, _, content in files
        for record in support.parse_file_records(content)
    ]
    assert to_multiset(
        records_df.select("file_path", "position", "payload")
    ) == to_multiset(expected)


@pytest.mark.parametrize("depth", [40, 990])
def test_preserves_deeply_nested_and_long_records(spark, depth):
    nested_array = "[" * depth + "1.50" + "]" * depth
    deep_record = (
        f'{{"Inner": {nested_array}, "Year": 1e3, "Category": {nested_array}}}'
    )
    numeric_record = '{"Year":1e400,"Category":0.12345678901234567890123,"Sex":1.50}'
    long_record = json.dumps(
        {"Category": "Long", "Motivation": 'a "quote", [and] more ' * 100_000}
    )
    files = [
        ("deep", TIMES[0], f'["{{}}", {deep_record}, {numeric_record}]'),
        ("long", TIMES[0], f"[{long_record}]"),
    ]
    records_df = publishing.source_records(
        support.make_df(spark, "source_files", files)
    )
    fields_df = records.with_fields(records_df, "payload").select(
        "payload", "year", "category"
    )
    expected = [
        (deep_record, "1e3", nested_array),
        (numeric_record, "1e400", "0.12345678901234567890123"),
        (long_record, None, "Long"),
    ]
    assert to_multiset(fields_df) == to_multiset(expected)


def iter_json_paths(value, path=""):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    yield path, json_types.get(type(value), "number")
    if isinstance(value, dict):
        for key, child in value.items():
            yield from iter_json_paths(
                child, f"{path}/{key.replace('~', '~0').replace('/', '~1')}"
            )
    elif isinstance(value, list):
        for child in value:
            yield from iter_json_paths(child, f"{path}/~*")


@few_large_examples
@given(st.lists(json_records, min_size=40))
def test_profile_counts_every_value_by_json_path(spark, input_records):
    deep_record = json.loads('{"a": [' * 100 + '"]}]} \\" [{"' + "]}" * 100)
    input_records = [
        *input_records,
        deep_record,
        {"Tags": [{"note": "]}", "inner": [i]} for i in range(5000)]},
    ]
    value_counts = Counter(
        typed_path for record in input_records for typed_path in iter_json_paths(record)
    )
    line_counts = Counter(
        typed_path
        for record in input_records
        for typed_path in set(iter_json_paths(record))
    )
    profile_df = discovery.profile_paths(
        texts(spark, map(json.dumps, input_records)).toDF("line")
    )
    assert to_multiset(profile_df) == to_multiset(
        (*typed_path, count, line_counts[typed_path])
        for typed_path, count in value_counts.items()
    )


def test_to_single_line_preserves_values_and_key_order(spark):
    actual = (
        texts(spark, [INDENTED_RECORD])
        .select(F.expr(json_text.to_single_line("text")))
        .first()[0]
    )
    assert not {"\r", "\n"} & set(actual)
    assert list(json.loads(actual).items()) == list(json.loads(INDENTED_RECORD).items())


def test_name_normalization_matches_in_spark_and_python(spark):
    names = [
        "Birth Country",
        " Birth Country ",
        "Sex\t",
        " AÑO ",
        "İ",
        "ΟΔΟΣ",
        "A.B",
        "",
        "\t \n",
    ]
    result_df = texts(spark, names).select("text", normalize_name_column(F.col("text")))
    assert to_multiset(result_df) == to_multiset(
        (name, normalize_name(name)) for name in names
    )
    assert [normalize_name(name) for name in names[:3]] == [
        "birth_country",
        "_birth_country_",
        "sex",
    ]


def test_coalesces_columns_with_same_normalized_name(spark):
    df = spark.createDataFrame(
        [("first", "second", 1901, None), (None, "second", None, "N/A")],
        "`Birth Country` STRING, Birth_Country STRING, Year BIGINT, `year\t` STRING",
    )
    normalized_df = records.normalize_columns(df)
    assert normalized_df.columns == ["birth_country", "year"]
    assert to_multiset(normalized_df) == to_multiset(
        [("first", "1901"), ("second", "N/A")]
    )


def test_parses_years_leniently(spark):
    def get_expected_decade(text):
        match = re.fullmatch(r"\s*([+-]?\d+)(\.\d*)?\s*", text, re.ASCII)
        return (
            str(int(match[1]) // 10 * 10)
            if match and -(2**31) <= int(match[1]) < 2**31
            else None
        )

    raw_years = [
        "1919.9",
        " 1910 ",
        "+1920",
        "-5",
        "-0.5",
        "2147483647",
        "-2147483648",
        "2147483648",
        "1e3",
    ]
    raw_years += corrupt_texts(raw_years, "+-. \n0٣e,", 500)
    result_df = texts(spark, raw_years).select("text", years.decade("text"))
    assert to_multiset(result_df) == to_multiset(
        (text, get_expected_decade(text)) for text in raw_years
    )
    assert spark.range(1999, 2000).select(years.decade("id")).first()[0] == "1990"


def test_timestamp_functions_ignore_session_time_zone(spark):
    pairs = [
        (start, end + timedelta(microseconds=1)) for start in TIMES for end in TIMES
    ]
    df = spark.createDataFrame(pairs, "start TIMESTAMP_NTZ, end TIMESTAMP_NTZ")
    result_df = df.select(
        times.utc_date("start"),
        times.truncate_to_minute("start"),
        times.millis_between("start", "end"),
    )
    millisecond = timedelta(milliseconds=1)
    assert to_multiset(result_df) == to_multiset(
        (
            str(start.date()),
            start.replace(second=0, microsecond=0),
            (end - start) // millisecond,
        )
        for start, end in pairs
    )


def test_sql_quoting_escapes_special_characters(spark):
    special_text = "it's \\ ${spark.master} \n\x00 é"
    row = spark.sql(f"SELECT {literal(special_text)} AS {identifier('a`b.c')}").first()
    assert row.asDict() == {"a`b.c": special_text}
