"""Tests for the files and catalog tables written by the batch jobs."""

import itertools
import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from awardlake.operators import discovery
from awardlake.operators.summaries import COUNTRY, DECADE, GENDER, SUMMARIES, Summary
from awardlake.plans import (
    columnar,
    compaction,
    crawler,
    incremental,
    retention,
    summary_jobs,
)
from awardlake.reports import quality
from awardlake.sources import (
    catalog,
    datasets,
    files,
    scratch,
    settings,
    upsert_table,
    zones,
)
from awardlake.sources.reruns import Dataset
from awardlake.sources.tables import read_table
from tests import support
from tests.odd_tables import VALID_RECORDS, INVALID_RECORDS, TABLES
from tests.support import to_multiset, list_data_files, make_laureate


def make_lines_df(spark, **lines_by_date):
    rows = [
        (line, date.replace("march_", "2025-03-"))
        for date, lines in lines_by_date.items()
        for line in lines
    ]
    return spark.createDataFrame(rows, zones.LINES_SCHEMA)


def test_edge_case_partition_values_round_trip(spark, odd_dir, tmp_path):
    laureates_df = read_table(spark, odd_dir, "laureates")
    exported_df = columnar.export_by_country(laureates_df, str(tmp_path / "export"))
    assert exported_df.schema == laureates_df.schema
    assert to_multiset(exported_df) == to_multiset(laureates_df)


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    country = F.when(F.col("id") % 2 == 0, "hot").otherwise(
        F.concat(F.lit("c"), F.col("id") % 20)
    )
    skewed_df = spark.range(40_000, numPartitions=8).select(
        country.alias("country"), F.md5(F.bin("id"))
    )
    with settings.preferring(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    ):
        datasets.write_rows(skewed_df, str(tmp_path / "rows"), "country")
    assert len(list_data_files(tmp_path / "rows" / "country=hot")) > 2


def test_summary_job_normalizes_column_names_and_writes_sorted_snappy_parquet(
    spark, tmp_path, caplog
):
    rows = [(1901, "Peace", "X"), (1903, None, "X"), (1910, "Arts", "")] + [
        (1909, "Arts", "X")
    ] * 2
    source_df = spark.createDataFrame(
        rows, "Year INT, Category STRING, `Birth Country` STRING"
    )
    source_df.write.parquet(str(tmp_path / "table"))
    database = catalog.create_scratch_database(spark)
    catalog.register_table(
        spark, database, "awards", str(tmp_path / "table"), "parquet", source_df.schema
    )

    with caplog.at_level("INFO", "awardlake"):
        for summary in (COUNTRY, DECADE):
            summary_jobs.summarize_table(
                spark, summary, database, "awards", str(tmp_path / summary.table)
            )

    assert "Wrote 3 rows of laureates_by_country" in caplog.text
    for partition_dir in (
        "laureates_by_country/birth_country=X",
        "laureates_by_decadal/decade=1900",
    ):
        (parquet_file,) = map(pq.ParquetFile, list_data_files(tmp_path / partition_dir))
        assert parquet_file.metadata.row_group(0).column(0).compression == "SNAPPY"
        actual = parquet_file.read(["category", "total_laureates"]).to_pydict()
        assert actual == {
            "category": [None, "Arts", "Peace"],
            "total_laureates": [1, 2, 1],
        }


def test_summaries_stop_on_first_failure_and_rerun_is_idempotent(spark, tmp_path):
    rows = [
        make_laureate(year="1901", birth_country="X"),
        make_laureate(year="1950", birth_country="Y"),
    ]
    counts_df = summary_jobs.materialize_base_counts(
        support.make_df(spark, "laureates", rows)
    )

    def count_with_task_failure(df, weight):
        return DECADE.count(df, weight).filter("raise_error('out of memory')")

    failing_summary = Summary(DECADE.table, DECADE.keys, count_with_task_failure)
    with pytest.raises(summary_jobs.SummaryJobError, match=DECADE.table):
        summary_jobs.write_summaries(
            counts_df, str(tmp_path), [GENDER, failing_summary, COUNTRY]
        )
    completion_flags = [
        Dataset(spark, str(tmp_path / summary.table)).is_complete()
        for summary in SUMMARIES
    ]
    assert completion_flags == [True, False, False]

    outputs = summary_jobs.write_summaries(counts_df, str(tmp_path))
    assert [
        output.read(spark).agg(F.sum("total_laureates")).first()[0]
        for output in outputs
    ] == [2, 2, 2]


def write_country_summary(
    spark, path: Path, *countries: str, mode: str = "overwrite", check: str = "true"
):
    laureates_df = support.make_df(
        spark,
        "laureates",
        [make_laureate(birth_country=country) for country in countries],
    )
    return summary_jobs.write_summary(
        COUNTRY, COUNTRY.count(laureates_df).filter(check), str(path), mode
    )


def test_rerun_replaces_all_partitions_for_every_reader_or_none_on_failure(
    spark, tmp_path
):
    def read_and_verify_countries() -> list[str]:
        catalog_countries = sorted(
            row.birth_country
            for row in spark.table(f"{database}.countries_restored").collect()
        )
        partitions_df = summary_jobs.partition_totals(
            spark, f"{database}.countries", COUNTRY
        ).select("partition_value")
        assert to_multiset(partitions_df) == to_multiset(
            (country,) for country in set(catalog_countries)
        )
        for rows in (
            pq.read_table(path).to_pylist(),
            catalog_countries and spark.read.parquet(str(path)).collect(),
        ):
            assert (
                sorted(
                    row["birth_country_verbatim"] or row["birth_country"]
                    for row in rows
                )
                == catalog_countries
            )
        return catalog_countries

    path = tmp_path / "countries"
    database = catalog.create_scratch_database(spark)
    long_names = ["é" * 150, "ü" * 150]
    write_country_summary(spark, path, "X", "Y/%", *long_names)
    crawler.crawl_processed_zone(spark, str(tmp_path), database)
    assert read_and_verify_countries() == ["X", "Y/%", *long_names]
    write_country_summary(spark, path, "X")
    assert read_and_verify_countries() == ["X"]
    with pytest.raises(Exception, match="disk full"):
        write_country_summary(
            spark,
            path,
            "Z",
            check="IF(total_laureates > 0, raise_error('disk full'), true)",
        )
    assert (Dataset(spark, str(path)).is_complete(), read_and_verify_countries()) == (
        False,
        ["X"],
    )
    (existing_file,) = list_data_files(path)
    write_country_summary(spark, path, "X", "Y", mode="append")
    assert (read_and_verify_countries(), existing_file.exists()) == (
        ["X", "X", "Y"],
        True,
    )
    write_country_summary(spark, path)
    assert (Dataset(spark, str(path)).is_complete(), read_and_verify_countries()) == (
        True,
        [],
    )

    (path / "notes.txt").write_text("mine")
    with pytest.raises(ValueError, match="left as it is"):
        write_country_summary(spark, path, "X")
    assert (path / "notes.txt").read_text() == "mine"


def test_table_shows_consistent_snapshot_after_each_rerun_step(
    spark, tmp_path, monkeypatch
):
    path, snapshots = tmp_path / "countries", []
    table_name = write_country_summary(spark, path, "X", "Y").register(
        spark, catalog.create_scratch_database(spark)
    )

    def with_snapshot(func):
        def wrapper(*args, **kwargs):
            result = func(*args, **kwargs)
            if not str(args[0]).startswith(("DESCRIBE", "SHOW")):
                spark.catalog.refreshTable(table_name)
                snapshots.append(
                    to_multiset(
                        spark.table(table_name).select(
                            "birth_country", "total_laureates"
                        )
                    )
                )
            return result

        return wrapper

    monkeypatch.setattr(spark, "sql", with_snapshot(spark.sql))
    monkeypatch.setattr(files, "move_all", with_snapshot(files.move_all))
    write_country_summary(spark, path, "X", "X", "Z")
    assert len(snapshots) > 5
    assert [rows for rows, _ in itertools.groupby(snapshots)] == [
        to_multiset([("X", 1), ("Y", 1)]),
        to_multiset([("X", 2), ("Z", 1)]),
    ]


def test_crash_between_rerun_renames_loses_no_data(spark, tmp_path):
    path = tmp_path / "countries"
    table_name = write_country_summary(spark, path, "X").register(
        spark, catalog.create_scratch_database(spark)
    )
    with support.crash_after(files, "move_all", 1):
        write_country_summary(spark, path, "Y")
    assert (
        path.exists(),
        to_multiset(spark.table(table_name).select("birth_country")),
    ) == (False, to_multiset([("X",)]))
    Dataset(spark, str(path)).begin_run()
    assert pq.read_table(path)["birth_country"].to_pylist() == ["X"]
    write_country_summary(spark, path, "Z")
    assert (
        to_multiset(spark.table(table_name).select("birth_country"))
        == to_multiset(catalog.list_partitions(spark, table_name))
        == {("Z",): 1}
    )


def test_incremental_summary_merges_each_date_once_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    initial_df = support.make_df(
        spark, "laureates", [make_laureate(year=year) for year in ("1901", "1902", "")]
    )
    new_batch = [
        make_laureate(year=year, processing_date="2025-03-02")
        for year in ("1902", "1903", None)
    ]
    new_batch = support.make_df(spark, "laureates", new_batch)
    summary = incremental.IncrementalSummary(spark, GENDER, str(tmp_path / "counts"))
    output_path = tmp_path / "out"
    summary.merge(initial_df)
    summary.publish(str(output_path))
    files_before = list_data_files(output_path)

    assert [summary.merge(new_batch), summary.merge(new_batch.union(initial_df))] == [
        ["2025-03-02"],
        [],
    ]
    summary.refresh(str(output_path), "2025-03-02")

    assert [file.parent.name for file in files_before if file.exists()] == ["year=1901"]
    actual_df = datasets.read_dataset(
        spark, str(output_path), summary.counts.schema, "year"
    )
    assert to_multiset(actual_df) == to_multiset(
        GENDER.count(initial_df.union(new_batch))
    )


def test_catch_up_completes_run_interrupted_after_merge(spark, tmp_path):
    daily_rows = [
        make_laureate(year=f"190{day}", processing_date=f"2025-03-0{day}")
        for day in (1, 2)
    ]
    summary = incremental.IncrementalSummary(spark, GENDER, str(tmp_path / "counts"))
    output_path = tmp_path / "out"
    summary.merge(support.make_df(spark, "laureates", daily_rows[:1]))

    assert summary.catch_up(
        support.make_df(spark, "laureates", daily_rows), str(output_path)
    ) == ["2025-03-02"]
    output_files = list_data_files(output_path)
    assert [file.parent.name for file in output_files] == ["year=1901", "year=1902"]
    assert (
        summary.catch_up(
            support.make_df(spark, "laureates", daily_rows), str(output_path)
        )
        == []
    )
    assert list_data_files(output_path) == output_files


def test_upserts_survive_compaction_and_failed_write(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upsert_table, "MAX_FOLDERS", 2)
    schema = StructType.fromDDL("key STRING, value INT")
    table = upsert_table.UpsertTable(spark, str(tmp_path), schema, ["key"])
    expected = {}
    for step, update in enumerate(
        [{"a": 1, None: 1}, {"a": None, "b": 2}, {None: 3}, {"b": 4}]
    ):
        table.upsert(
            spark.createDataFrame(list(update.items()), schema), {"step": step}
        )
        expected |= update
        assert to_multiset(table.read()) == to_multiset(expected.items())

    with pytest.raises(Exception, match="disk full"):
        table.upsert(table.read().filter("raise_error('disk full')"), {"step": 4})
    assert (table.note(), to_multiset(table.read())) == (
        {"step": 3},
        to_multiset(expected.items()),
    )
    assert to_multiset(table.read(version=1)) == to_multiset([("a", 1), (None, 1)])


def test_recrawl_adds_partitions_and_keeps_existing_rows_readable(spark, tmp_path):
    raw_path = str(tmp_path / "raw")
    database = f"new_{tmp_path.name}"
    raw_crawler = crawler.RawCrawler(
        spark, raw_path, database, "laureates", str(tmp_path / "profile")
    )
    zones.append_lines(
        make_lines_df(spark, march_01=['{"Year": 1e3, "Size": 1}', *INVALID_RECORDS]),
        raw_path,
    )
    raw_crawler.crawl()
    assert dict(spark.table(raw_crawler.name).dtypes)["Size"] == "bigint"

    zones.append_lines(
        make_lines_df(spark, march_02=['{"Size": "big", "Place": {"Floor": [1]}}']),
        raw_path,
    )
    assert raw_crawler.crawl() == ["2025-03-02"]
    actual_df = spark.sql(
        f"SELECT Year, Size, Place.Floor[0], processing_date FROM {database}.laureates"
    )
    assert to_multiset(actual_df) == to_multiset(
        [(1000.0, "1", None, "2025-03-01"), (None, "big", 1, "2025-03-02")]
    )
    assert spark.sql(f"SHOW PARTITIONS {database}.laureates").count() == 2
    assert to_multiset(
        crawler.read_known_fields(spark, database, "laureates").select("year")
    ) == to_multiset([("1e3",), (None,)])


def test_crawled_table_matches_reported_schema_and_raw_lines(spark, tmp_path):
    records = [
        '{"Year": 1903, "Birth Country": "X", "Category": "A"}',
        '{"birth country": "Y", "category": "B"}',
    ]
    raw_path = str(tmp_path / "raw")
    database = catalog.create_scratch_database(spark)
    lines_df = make_lines_df(spark, march_01=records)
    zones.append_lines(lines_df, raw_path)
    raw_crawler = crawler.RawCrawler(
        spark, raw_path, database, "laureates", str(tmp_path / "profile")
    )
    raw_crawler.crawl()
    columns_df = (
        raw_crawler.columns()
        .orderBy("is_partition", "column_name")
        .select("registered_name", "data_type")
    )
    assert spark.table(raw_crawler.name).dtypes == columns_df.collect()
    assert to_multiset(
        spark.table(raw_crawler.name).select("Category", "category_2")
    ) == to_multiset([("A", None), (None, "B")])

    from_table = summary_jobs.summarize_table(
        spark, COUNTRY, database, "laureates", str(tmp_path / "out")
    )
    from_lines = summary_jobs.summarize_raw_lines(lines_df, str(tmp_path / "direct"))[2]
    assert (
        to_multiset(from_table.read(spark))
        == to_multiset(from_lines.read(spark))
        == to_multiset([("X", "A", 1), ("Y", "B", 1)])
    )


def test_recent_landings_query_prunes_partitions_to_last_week(spark, tmp_path):
    raw_path = str(tmp_path / "raw")
    database = catalog.create_scratch_database(spark)
    zones.append_lines(
        make_lines_df(
            spark,
            march_01=VALID_RECORDS[:1],
            march_02=VALID_RECORDS[:1],
            march_08=VALID_RECORDS[:2],
        ),
        raw_path,
    )
    raw_crawler = crawler.RawCrawler(
        spark, raw_path, database, "laureates", str(tmp_path / "profile")
    )
    raw_crawler.crawl()
    recent_df = crawler.count_recent_landings(
        spark, raw_crawler.database, raw_crawler.table
    )
    assert {Path(file).parent.name[-2:] for file in recent_df.inputFiles()} == {
        "02",
        "08",
    }
    assert to_multiset(recent_df) == to_multiset(
        [("2025-03-02", "Physics", 1), ("2025-03-08", "Physics", 2)]
    )


def test_schema_inference_covers_every_key_and_nesting_level(spark):
    deep_record = '{"a": ' * 20 + "1" + "}" * 20
    wide_record = json.dumps({f"key{number}": number for number in range(10_001)})
    profile_df = discovery.profile_paths(
        make_lines_df(spark, march_01=[deep_record, wide_record]), integers=True
    )
    schema = discovery.build_record_schema(discovery.infer_path_types(profile_df))
    assert schema.pop("a") == "struct<`a`: " * 19 + "bigint" + ">" * 19
    assert schema == dict.fromkeys(json.loads(wide_record), "bigint")
    assert support.explain_plan(profile_df, "simple").count("parseJson(concat") == 1


def test_large_raw_file_is_split_across_tasks_and_preserves_line_numbers(
    spark, tmp_path
):
    partition_dir = tmp_path / "raw" / "processing_date=2025-03-01"
    partition_dir.mkdir(parents=True)
    (partition_dir / "large.json").write_text(
        "".join(f'{{"Number": {number}}}\n' for number in range(1, 5001))
    )
    with settings.preferring(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        assert (
            zones.read_lines_with_blocks(spark, str(partition_dir.parent))
            .select("block")
            .distinct()
            .count()
            > 5
        )
        rows = columnar.read_numbered_lines(spark, str(partition_dir.parent)).collect()
    assert sorted(
        (row.line_number, json.loads(row.line)["Number"]) for row in rows
    ) == [(n, n) for n in range(1, 5001)]


def test_retention_archives_only_expired_partitions(spark, tmp_path):
    raw_crawler = crawler.RawCrawler(
        spark,
        str(tmp_path / "raw"),
        catalog.create_scratch_database(spark),
        "t",
        str(tmp_path / "state"),
    )
    zones.append_lines(
        make_lines_df(spark, march_01=VALID_RECORDS[:2], march_02=VALID_RECORDS[:1]),
        raw_crawler.path,
    )
    raw_crawler.crawl()
    expired, retained = (
        (file, file.read_bytes()) for file in list_data_files(tmp_path / "raw")
    )
    zones.append_lines(
        make_lines_df(spark, march_03=['{"Brand New": 1}']), raw_crawler.path
    )
    for _ in range(2):
        retention.archive_expired_partitions(
            raw_crawler, str(tmp_path / "archive"), days=2
        )
        assert raw_crawler.dates() == ["2025-03-02", "2025-03-03"]
        assert [
            file.read_bytes() for file in list_data_files(tmp_path / "archive")
        ] == [expired[1]]
        assert (expired[0].exists(), retained[0].read_bytes()) == (False, retained[1])
        assert to_multiset(
            spark.table(raw_crawler.name).select("Brand New")
        ) == to_multiset([(None,), (1,)])


def test_register_table_refuses_to_replace_managed_table(spark, tmp_path):
    database = catalog.create_scratch_database(spark)
    df = spark.range(3)
    df.write.saveAsTable(f"{database}.kept")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_table(
            spark, database, "kept", str(tmp_path), "parquet", df.schema
        )
    assert spark.table(f"{database}.kept").count() == 3


def test_processed_zone_crawler_discovers_tables_from_root_path(spark, tmp_path):
    df = spark.createDataFrame(
        [("+1920", "a/b", 1)], "year STRING, place STRING, total INT"
    )
    df.write.partitionBy("year", "place").parquet(str(tmp_path / "nested"))
    df.write.parquet(str(tmp_path / "flat"))
    (tmp_path / "empty").mkdir()
    database = catalog.create_scratch_database(spark)
    partition_columns_by_table = crawler.crawl_processed_zone(
        spark, str(tmp_path), database
    )
    assert partition_columns_by_table == {"flat": [], "nested": ["year", "place"]}
    for table in partition_columns_by_table:
        assert to_multiset(
            spark.table(f"{database}.{table}").select(*df.columns)
        ) == to_multiset(df)


def without_nulls(value):
    if isinstance(value, dict):
        return {
            key: without_nulls(child)
            for key, child in value.items()
            if child is not None
        }
    return list(map(without_nulls, value)) if isinstance(value, list) else value


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
def test_parquet_conversion_preserves_all_field_values(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    typed_df = columnar.raw_zone_all_fields_to_parquet(spark, input_dir)
    column_types = dict(typed_df.dtypes)
    actual_rows = [
        json.loads(row[0])
        for row in typed_df.select(F.to_json(F.struct("*"))).collect()
    ]
    actual_rows = {
        (row["file_name"], row["line_number"]): without_nulls(row)
        for row in actual_rows
    }
    valid_lines = [
        row
        for row in support.table_rows(input_dir, "raw_lines")
        if not support.get_record_error(row["line"])
    ]
    assert len(actual_rows) == len(valid_lines)

    column_renames = {
        "processing_date": "processing_date_2",
        "": "_2",
        "category": "category_2",
    }
    column_renames |= (
        {"birth country": "birth country_2", "Sex": "Sex_2", "sex": "sex_3"}
        if "SEX" in column_types
        else {}
    )
    for line in valid_lines:
        row = actual_rows[line["file_name"], line["line_number"]]
        for key, value in without_nulls(json.loads(line["line"])).items():
            column = column_renames.get(key, key)
            if column_types[column] == "string":
                assert row[column] == support.get_field_text(line["line"], key)
            elif key != "a/b":
                assert row[column] == value


def test_malformed_lines_and_invalid_rows_are_quarantined(spark, odd_dir, tmp_path):
    lines_df = read_table(spark, odd_dir, "raw_lines")
    database = catalog.create_scratch_database(spark)
    columnar.convert_known_fields(
        lines_df, str(tmp_path / "rows"), str(tmp_path / "bad"), database, "rows"
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "bad")).select(
        "file_name", "line_number", "line", "error_type"
    )
    assert to_multiset(quarantined_df) == to_multiset(
        (file_name, line_number, line, error)
        for file_name, line_number, _, line in TABLES["raw_lines"]
        if (error := support.get_record_error(line))
    )

    valid_row = make_laureate(
        year="1901", category="Unknown", full_name="A", sex="F", birth_country="X"
    )
    laureates_df = support.make_df(
        spark, "laureates", [valid_row, valid_row | {"year": "N/A", "sex": " "}]
    )
    quality.check_rows(laureates_df, str(tmp_path / "failing"))
    (invalid_row,) = spark.read.parquet(str(tmp_path / "failing")).collect()
    assert invalid_row.broken_rules == ["bad_year", "missing_sex"]


def test_compaction_preserves_lines_and_bounds_file_count_and_size(spark, tmp_path):
    target_bytes = 20_000
    rows = [
        ("huge", number, "2025-03-01", "same line é" * (number % 9))
        for number in range(3000)
    ]
    rows += [
        (f"long-{size}", 1, "2025-03-01", "x" * size)
        for size in (300, 9_000, 19_000, 19_999, 70_000)
    ]
    rows += [
        (f"small-{number}", 1, "2025-03-02", text)
        for number, text in enumerate(INVALID_RECORDS)
    ]
    input_file_counts = compaction.compact(
        support.make_df(spark, "raw_lines", rows), str(tmp_path / "out"), target_bytes
    )

    assert to_multiset(input_file_counts) == to_multiset(
        [("2025-03-01", 6), ("2025-03-02", len(INVALID_RECORDS))]
    )
    for date in ("2025-03-01", "2025-03-02"):
        contents = [
            file.read_bytes()
            for file in list_data_files(tmp_path / "out" / f"processing_date={date}")
        ]
        actual_lines = Counter(
            line for content in contents for line in content.decode().split("\n")[:-1]
        )
        assert actual_lines == Counter(
            line for _, _, row_date, line in rows if row_date == date
        )
        assert len(contents) <= -(-sum(map(len, contents)) // target_bytes)
        assert all(
            len(content) <= 2 * target_bytes or content.count(b"\n") == 1
            for content in contents
        )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
def test_compaction_reports_statistics_per_date(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    expected = []
    rows = support.table_rows(input_dir, "raw_lines")
    for date in {row["processing_date"] for row in rows}:
        partition_rows = [row for row in rows if row["processing_date"] == date]
        lines, file_names = [row["line"] for row in partition_rows], {
            row["file_name"] for row in partition_rows
        }
        size_bytes = sum(len(line.encode()) + 1 for line in lines)
        expected.append(
            (date, len(file_names), 1, len(lines), len(set(lines)), size_bytes)
        )
    assert to_multiset(compaction.compact_raw_zone(spark, input_dir)) == to_multiset(
        expected
    )


def test_scratch_files_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in scratch.materialize(spark.range(1), "test").inputFiles()
    )
