"""Test that valid JSON exceeding Spark's parser limits is published, delivered and counted normally.

All inputs, including the corrupted ones, are synthetic.
"""

import json
import random
import time

import pytest
from pyspark.sql import functions as F

from awardlake.functions import json_text, unusual_json
from awardlake.operators import discovery, publishing, records, transform
from awardlake.plans import columnar, crawler, lake
from awardlake.reports import raw_zone
from awardlake.sources import catalog, zones
from tests import support
from tests.odd_tables import VALID_RECORDS, INVALID_RECORDS, TIMES
from tests.support import b64, to_multiset
from tests.test_json_rules import corrupt_texts, texts

NORMAL_RECORD = '{"Year":1e400,"Category":0.12345678901234567890123}'


def nested(depth: int, inner: str = "1.50") -> str:
    return '[{"a":' * (depth // 2) + inner + "}]" * (depth // 2)


# Maps each record to its expected (year, category) values.
OVERSIZED_RECORDS = {
    f'{{"Inner": {nested(1002)}, "Year": 1e3, "Category": 1.50}}': ("1e3", "1.50"),
    f'{{"Year": 1901, "Category": {nested(3000)}}}': ("1901", nested(3000)),
    f'{{"{"k" * 50_001}": null, "Y\\u0065ar": -0, "Category": "Long \\"key\\""}}': (
        "-0",
        'Long "key"',
    ),
    f'{{"Year": {"7" * 1001}.50, "Category": null}}': ("7" * 1001 + ".50", None),
}


def source_files(spark, contents):
    files = [(str(index), TIMES[0], content) for index, content in enumerate(contents)]
    return support.make_df(spark, "source_files", files)


def test_publishes_oversized_and_adjacent_records_verbatim(spark):
    contents = [f"[ {NORMAL_RECORD},\n 7, {record} ]" for record in OVERSIZED_RECORDS]
    result_df = records.with_fields(
        publishing.source_records(source_files(spark, contents)), "payload"
    )
    normal_rows = [(0, NORMAL_RECORD, "1e400", "0.12345678901234567890123")] * len(
        OVERSIZED_RECORDS
    )
    expected = [
        *normal_rows,
        *[(2, record, *fields) for record, fields in OVERSIZED_RECORDS.items()],
    ]
    assert to_multiset(
        result_df.select("position", "payload", "year", "category")
    ) == to_multiset(expected)


def test_reads_string_over_twenty_million_characters_without_truncation(spark):
    content_expr = """concat('[{"Category":"', repeat('x', 20000001 + id), '"},{"Category":"y"}]')"""
    records_df = publishing.source_records(
        spark.range(1, numPartitions=1).selectExpr(f"{content_expr} AS content")
    )
    lengths_df = records.with_fields(records_df, "payload", ["category"]).select(
        F.length("category")
    )
    assert to_multiset(lengths_df) == to_multiset([(20_000_001,), (1,)])


def test_rejects_malformed_oversized_files(spark):
    deep_json, long_key = nested(1002), "k" * 50_001
    expected_errors = {
        f"[{deep_json}": "bad_json",
        f"[{deep_json},]": "bad_json",
        f"[{deep_json}}}": "bad_json",
        f"[{deep_json} 1]": "bad_json",
        f"[{deep_json}] []": "bad_json",
        f"[{deep_json}, true-1]": "bad_json",
        f'[{{"{long_key}": 1, "\\u006b{long_key[1:]}": 2}}]': "bad_json",
        f'[{{"{long_key}\t": 1}}]': "bad_json",
        f"[0{'7' * 1001}]": "bad_json",
        f'{{"a": {deep_json}}}': "not_array",
        f"[{deep_json}]": None,
    }
    result_df = publishing.with_file_records(
        source_files(spark, expected_errors)
    ).select("content", "problem")
    assert to_multiset(result_df) == to_multiset(expected_errors.items())


def test_validation_matches_strict_parser_for_corruption_at_any_depth(spark):
    rng = random.Random(3)
    inner_texts = corrupt_texts(
        [f'{{"b": [{text}]}}' for text in VALID_RECORDS], '{},:"\\ 0-e.', 60
    )
    errors = {
        f'{{"a": [{nested(rng.choice([494, 496, 498, 1200]), inner_text)}, {nested(1002)}]}}': (
            support.get_record_error(f'{{"a":[{{"a":{inner_text}}}]}}')
        )
        for inner_text in inner_texts
    }
    errors |= {
        nested(1002): "not_object",
        f"{nested(1002)},1": "bad_json",
        f"1],[{nested(1002)}": "bad_json",
    }
    assert {None, "bad_json"} < set(errors.values())
    df = texts(spark, errors).toDF("payload")
    assert to_multiset(
        transform.validate_payloads(df).select("payload", "error_type")
    ) == to_multiset(errors.items())
    request_df = support.make_df(
        spark,
        "transform_requests",
        [("call", TIMES[0], [{"data": b64(text)} for text in errors])],
    )
    decoded_df = transform.decode_and_validate(
        transform.explode_request_records(request_df)
    )
    assert to_multiset(decoded_df.select("position", "error_type")) == to_multiset(
        enumerate(errors.values())
    )
    results = transform.build_responses(request_df).select("records.result").first()[0]
    assert results == ["Failed" if error else "Ok" for error in errors.values()]
    assert to_multiset(
        records.with_record(df, "payload").select("payload", "error_type")
    ) == to_multiset(errors.items())


def test_pipeline_ingests_and_counts_oversized_record(spark, tmp_path):
    deep_record = f'{{"Inner": {nested(1002)}, "Year": 1911, "Category": "Deep"}}'
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "awards.json").write_text(
        f'[{deep_record}, {{"Year": 1901, "Category": "Flat"}}]'
    )
    lake_paths = lake.Lake(str(tmp_path / "lake"))
    database = catalog.create_scratch_database(spark)
    lake.run_pipeline(spark, str(tmp_path / "drop"), lake_paths, database)
    assert deep_record in [
        row.line for row in zones.read_lines(spark, lake_paths.zones.raw).collect()
    ]
    beyond_max_depth_df = spark.table(f"{database}.laureates").selectExpr(
        "`Inner`" + "[0].a" * 31 + "[0]"
    )
    assert to_multiset(beyond_max_depth_df) == to_multiset(
        [(nested(940)[1:-1],), (None,)]
    )
    summary_df = lake.read_summary(spark, database, lake.GENDER).select(
        "category", lake.TOTAL
    )
    assert to_multiset(summary_df) == to_multiset([("Deep", 1), ("Flat", 1)])


def test_fallback_parser_matches_strict_parser_at_every_level():
    for text in [
        *VALID_RECORDS,
        *INVALID_RECORDS,
        *corrupt_texts(
            [*VALID_RECORDS, f"[{','.join(VALID_RECORDS[:3])}]"],
            '{}[],:"\\ 0-e.\t',
            5000,
        ),
    ]:
        assert unusual_json.record_error(text) == support.get_record_error(text)
        for max_depth in (1, 99):
            try:
                children = [
                    text[start:end]
                    for start, end, depth, _ in unusual_json.spans(text, max_depth)
                    if depth == 1
                ]
            except ValueError:
                children = None
            assert (children is None) == (support.get_record_error(text) == "bad_json")
            if children:
                assert (
                    children
                    == support.split_json_children(text)[
                        slice(1, None, 2) if text.strip()[0] == "{" else slice(None)
                    ]
                )
    assert unusual_json.record_error(f'{{"a": {nested(200_000)}}}') is None


def test_only_deep_or_oversized_json_needs_fallback_parser(spark):
    long_json = json.dumps([{"Note": 'a "quote" [' * 9000, "Digits": "7" * 2000}] * 3)
    regular_texts = [
        *VALID_RECORDS,
        *INVALID_RECORDS,
        long_json,
        long_json[:-9],
        long_json[:50_001],
        f"{long_json}]]",
        nested(32),
    ]
    fallback_texts = [*OVERSIZED_RECORDS, nested(34), nested(2000)[:-5]]
    result_df = texts(spark, regular_texts + fallback_texts).filter(
        json_text.needs_fallback_parser("text")
    )
    assert to_multiset(result_df) == to_multiset((text,) for text in fallback_texts)


def test_single_deep_record_does_not_stall_file_processing(spark):
    flat_records = ",".join(
        f'{{"Year": {year}, "Category": "Peace", "Sex": null}}'
        for year in range(80_000)
    )
    files_df = source_files(spark, [f'[{{"Inner": {nested(40)}}}, {flat_records}]'])
    start_time = time.monotonic()
    key_counts_df = (
        publishing.messages_and_notices(files_df)
        .groupBy("partition_key")
        .agg(F.count_distinct("payload"))
    )
    assert to_multiset(key_counts_df) == to_multiset(
        [("Peace", 80_000), ("Unknown", 1)]
    )
    assert time.monotonic() - start_time < 60


def test_infers_types_paths_and_columns_for_oversized_fields(spark, tmp_path):
    huge_number, long_key = "7" * 1001, "k" * 50_001
    members = [
        f'"Deep": {"[" * 1001}{"]" * 1001}',
        f'"Huge": {huge_number}',
        f'"Holder": {{"n": {huge_number}, "z": 5}}',
    ]
    members += [f'"{long_key}": true', f'"Keyed": {{"{long_key}": 1}}, "Empty": ""']
    rows = [
        ("file", index, "2025-03-01", f'{{{text}, "Full Name": "A"}}')
        for index, text in enumerate(members)
    ]
    lines_df = support.make_df(spark, "raw_lines", rows)
    raw_crawler = crawler.create_scratch_crawler(spark)
    raw_crawler.typing = discovery.SchemaLimits(max_depth=2)
    zones.append_lines(lines_df, raw_crawler.path)
    raw_crawler.crawl()

    json_types = {
        "Deep": "array",
        "Huge": "number",
        "Holder": "object",
        long_key: "boolean",
        "Keyed": "object",
    }
    json_types |= {"Empty": "string", "Full Name": "string"}
    assert (
        dict(
            raw_zone.field_profile(lines_df).select("field_name", "json_type").collect()
        )
        == json_types
    )
    column_types = {
        name: {"number": "double", "object": "struct"}.get(json_type, json_type)
        for name, json_type in json_types.items()
    }
    assert (
        dict(
            raw_crawler.columns()
            .filter("NOT is_partition")
            .select("column_name", "data_type")
            .collect()
        )
        == column_types
    )
    path_types = dict(
        raw_zone.nested_paths(lines_df).select("path", "json_type").collect()
    )
    assert (
        path_types["/Holder/z"],
        path_types["/Deep" + "/~*" * 1000],
        len(path_types),
    ) == ("number", "array", 1010)

    columnar_df = columnar.convert_all_fields(
        lines_df,
        str(tmp_path / "copy"),
        raw_crawler.database,
        "copy",
        raw_crawler.typing,
    )
    for df in (spark.table(raw_crawler.name), columnar_df):
        agg_exprs = (
            "count(`Full Name`)",
            "max(length(Deep[0]))",
            "max(Huge)",
            "max(Holder.z)",
            "max(length(Keyed))",
        )
        assert df.selectExpr(
            *agg_exprs, f"max({raw_crawler.column_of(long_key)})"
        ).first() == ((5, 2000, float("inf"), 5, len(long_key) + 7, True))


def test_high_cardinality_keys_become_map_or_raise_before_collect(spark, caplog):
    rows = [
        json.dumps({"Scores": {f"id{i}": {"n": i}}, f"top{i}": 1}) for i in range(30)
    ]
    path_types = discovery.infer_path_types(
        discovery.profile_paths(texts(spark, rows).toDF("line"), integers=True)
    )
    schema = discovery.build_record_schema(
        path_types, discovery.SchemaLimits(max_fields=10, max_paths=31)
    )
    assert (schema["Scores"], len(schema)) == ("map<string, string>", 31)
    assert "/Scores is typed as map<string, string>" in caplog.text
    with pytest.raises(ValueError, match="over 30 paths"):
        discovery.build_record_schema(
            path_types, discovery.SchemaLimits(max_fields=10, max_paths=30)
        )


def test_drops_keys_from_records_of_any_depth(spark):
    df = texts(
        spark,
        [
            f'{{"a": {inner}, "B\\u0069rth": 1, "\\"": 1.50}}'
            for inner in ("null", nested(2000))
        ],
    )
    assert to_multiset(records.drop_json_keys(df, "text", ["Birth"])) == to_multiset(
        (f'{{"a":{inner},"\\"":1.50}}',) for inner in ("null", nested(2000))
    )
