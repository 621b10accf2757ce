"""Tests for data lake maintenance: loading, compaction, retention, corrections and erasure.

All records and people are synthetic.
"""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from awardlake.operators.summaries import COUNTRY
from awardlake.plans import compaction, crawler, erasure, loading, retention
from awardlake.plans.lake import (
    Lake,
    run_maintenance,
    read_summary,
    refresh_summaries,
    run_pipeline,
)
from awardlake.sources import catalog, datasets, files, zones
from awardlake.sources.drop_folder import PACKED
from awardlake.sources.manifests import Change, Manifest
from tests import support
from tests.support import add_table_file, at, b64, to_multiset, list_data_files


def make_country_record(country: str, **extra_fields) -> str:
    return json.dumps({"Birth Country": country, **extra_fields})


def make_source_file(name: str, day: int, *countries: str) -> tuple:
    return (
        name,
        at(f"2025-03-{day:02d} 10:00"),
        f"[{','.join(make_country_record(country, File=name) for country in countries)}]",
    )


def make_raw_lines_df(spark, day: int, *lines: str):
    return support.make_df(
        spark, "raw_lines", [("file", 1, f"2025-03-{day:02d}", line) for line in lines]
    )


def read_file_bytes(*directories: str) -> dict[Path, bytes]:
    return {
        file: file.read_bytes()
        for directory in directories
        for file in list_data_files(Path(directory))
    }


def countries(spark, database: str) -> dict[str, int]:
    return dict(
        read_summary(spark, database, COUNTRY)
        .select("birth_country", "total_laureates")
        .collect()
    )


def test_pipeline_reruns_after_backfill_compaction_and_retention(
    spark, tmp_path, monkeypatch
):
    def ingest(*source_files: tuple) -> list[str]:
        add_table_file(tmp_path, "source_files", source_files)
        return run_pipeline(
            spark,
            str(tmp_path / "source_files.parquet"),
            lake,
            database,
            PACKED,
            at_file_time=True,
        )

    lake = Lake(str(tmp_path / "lake"))
    database = catalog.create_scratch_database(spark)
    ingest(make_source_file("a", 1, "Old"), make_source_file("b", 5, "X"))
    backfill_df = support.make_df(
        spark,
        "source_files",
        [make_source_file("c", 1, "Old"), make_source_file("d", 5, "Y")],
    )
    loading.backfill(backfill_df, lake.raw)
    run_maintenance(spark, lake, database, days=3)
    assert [
        len(list_data_files(Path(directory)))
        for directory in (lake.raw, lake.archive, lake.retired)
    ] == [1, 1, 4]
    assert ingest(make_source_file("e", 5, "X"), make_source_file("f", 6, "Z")) == [
        "2025-03-05",
        "2025-03-06",
    ]

    laureates_df = spark.table(f"{database}.laureates")
    assert (
        to_multiset(laureates_df.select("File"))
        == to_multiset(spark.read.json(lake.raw).select("File"))
        == to_multiset("bdef")
    )
    assert all(lake.raw in file for file in laureates_df.inputFiles())
    partitions_df = spark.sql(f"SHOW PARTITIONS {database}.laureates")
    assert to_multiset(partitions_df) == to_multiset(
        [("processing_date=2025-03-05",), ("processing_date=2025-03-06",)]
    )
    assert to_multiset(
        retention.read_archive(spark, lake.archive).select("line")
    ) == to_multiset((make_country_record("Old", File=name),) for name in "ac")
    parquet_data = pq.read_table(f"{lake.processed}/{COUNTRY.table}").to_pydict()
    assert dict(
        zip(parquet_data["birth_country"], parquet_data["total_laureates"])
    ) == {"X": 2, "Y": 1, "Z": 1}
    assert countries(spark, database) == {"X": 2, "Y": 1, "Z": 1}

    # With no new input, the pipeline must not list raw files or launch any Spark jobs.
    files_before = read_file_bytes(lake.raw, lake.processed)
    tracker = spark.sparkContext.statusTracker()
    last_job_id = max(tracker.getJobIdsForGroup())
    for function_name in ("files_of", "read_lines"):
        monkeypatch.delattr(zones, function_name)
    assert (
        run_pipeline(
            spark, str(tmp_path / "source_files.parquet"), lake, database, PACKED
        )
        == []
    )
    assert (
        read_file_bytes(lake.raw, lake.processed),
        max(tracker.getJobIdsForGroup()),
    ) == (files_before, last_job_id)


def test_crawl_reads_only_new_files_and_detects_corrections_and_compaction(
    spark, tmp_path
):
    def crawl_and_count() -> tuple[list[str], dict[str, int]]:
        changed_dates = raw_crawler.crawl()
        return changed_dates, dict(
            raw_crawler.counts()
            .groupBy("birth_country")
            .agg(F.sum("total_laureates"))
            .collect()
        )

    raw_path = str(tmp_path / "raw")
    retired_path = str(tmp_path / "retired")
    expected_dates = ["2025-03-01"]
    raw_crawler = crawler.RawCrawler(
        spark,
        raw_path,
        catalog.create_scratch_database(spark),
        "laureates",
        str(tmp_path / "state"),
    )
    zones.append_lines(make_raw_lines_df(spark, 1, make_country_record("A")), raw_path)
    assert crawl_and_count() == (expected_dates, {"A": 1})

    # Corrupt the first file: if the crawler reread it, its record would drop out of the counts.
    ((first_file, content),) = read_file_bytes(raw_path).items()
    first_file.write_bytes(b"x" * len(content))
    zones.append_lines(make_raw_lines_df(spark, 1, make_country_record("B")), raw_path)
    assert crawl_and_count() == (expected_dates, {"A": 1, "B": 1})

    compaction.overwrite_date_partitions(
        make_raw_lines_df(spark, 1, make_country_record("C"), make_country_record("C")),
        raw_path,
        retired_path,
    )
    assert sum(map(len, read_file_bytes(raw_path).values())) == 2 * len(content)
    assert crawl_and_count() == (expected_dates, {"C": 2})

    zones.append_lines(make_raw_lines_df(spark, 1, make_country_record("D")), raw_path)
    with support.crash_after(files, "move_all", 1):
        compaction.compact_zone(spark, raw_path, retired_path)
    assert crawl_and_count() == (expected_dates, {"C": 2, "D": 1})
    assert (len(read_file_bytes(raw_path)), spark.table(raw_crawler.name).count()) == (
        1,
        3,
    )

    # Bypass the loaders: replace a file with one of the same size and add a default (null date) partition.
    ((compacted_file, content),) = read_file_bytes(raw_path).items()
    compacted_file.rename(compacted_file.with_name("by-hand.json")).write_bytes(
        content.replace(b'"D"', b'"E"')
    )
    (
        default_partition_dir := Path(
            raw_path, f"processing_date={datasets.DEFAULT_PARTITION_NAME}"
        )
    ).mkdir()
    (default_partition_dir / "by-hand.json").write_text(make_country_record("F"))
    assert crawl_and_count() == (
        [*expected_dates, datasets.DEFAULT_PARTITION_NAME],
        {"C": 2, "E": 1, "F": 1},
    )
    assert (
        retention.archive_expired_partitions(raw_crawler, str(tmp_path / "archive")),
        spark.table(raw_crawler.name).count(),
    ) == ([], 4)


def test_commit_keeps_existing_files_if_staged_replacement_is_missing(spark, tmp_path):
    (tmp_path / "old").write_text("{}")
    change = Change(
        str(tmp_path / "lost"), {"new": "new"}, str(tmp_path / "retired"), ["old"]
    )
    with pytest.raises(OSError, match="could not be moved"):
        Manifest(spark, str(tmp_path), "compaction").commit(lambda version: change)
    assert (tmp_path / "old").exists()


def test_erasure_removes_only_matching_records_from_raw_archive_and_error_zones(
    spark, tmp_path
):
    lake = Lake(str(tmp_path / "lake"))
    database = catalog.create_scratch_database(spark)
    erased_lines = [
        make_country_record("Gone", **{"Laureate ID": person_id})
        for person_id in (7, "7", 8)
    ]
    retained_lines = [
        make_country_record("Kept", **{"Laureate ID": person_id})
        for person_id in (" 7", 7.0, 70, None)
    ]
    malformed_lines = ["", '{"Laureate ID": 7,}']
    zones.append_lines(
        make_raw_lines_df(
            spark, 1, *erased_lines, *retained_lines, *malformed_lines
        ).union(make_raw_lines_df(spark, 2, erased_lines[0])),
        lake.raw,
    )
    zones.append_lines(make_raw_lines_df(spark, 3, retained_lines[0]), lake.raw)
    zones.append_lines(
        make_raw_lines_df(spark, 1, erased_lines[2], retained_lines[0]), lake.archive
    )
    failures = [
        ("a{b}/c", erased_lines[0]),
        ("a{b}/c", retained_lines[0]),
        ("", erased_lines[2]),
        ("untouched", "{bad"),
    ]
    rows = [
        {"error_type": error_type, "data": b64(text)} for error_type, text in failures
    ]
    datasets.write_rows(
        support.make_df(spark, "failed_records", rows), lake.errors, "error_type"
    )
    failed_delivery_df = spark.range(1).select(
        F.lit(erased_lines[1]).alias("payload"),
        F.lit("delivery_failed").alias("error_type"),
    )
    failed_delivery_df.write.mode("append").partitionBy("error_type").parquet(
        lake.errors
    )
    refresh_summaries(spark, lake, database)
    unaffected_files = read_file_bytes(
        f"{lake.raw}/processing_date=2025-03-03", f"{lake.errors}/error_type=untouched"
    )

    ids_df = spark.range(7, 10).union(spark.range(7, 8))
    retired_path = str(tmp_path / "set-aside")
    expected_report = [
        ("raw", "2025-03-01", 3, 2),
        ("raw", "2025-03-02", 1, 1),
        ("archive", "2025-03-01", 1, 1),
    ]
    expected_report += [
        ("errors", error_type, 1, 1) for error_type in ("a{b}/c", "", "delivery_failed")
    ]
    assert to_multiset(
        erasure.erase_people(lake, database, ids_df, retired_path)
    ) == to_multiset(expected_report)

    files_after = read_file_bytes(
        lake.raw, lake.errors, lake.archive, f"{lake.progress('crawler')}/conformed"
    )
    assert unaffected_files.items() <= files_after.items() and not any(
        b"Gone" in content for content in files_after.values()
    )
    assert to_multiset(zones.read_lines(spark, lake.raw).select("line")) == to_multiset(
        zip([*retained_lines, retained_lines[0], *malformed_lines])
    )
    assert to_multiset(spark.read.parquet(lake.errors).select("data")) == to_multiset(
        [(b64(retained_lines[0]),), (b64("{bad"),)]
    )
    assert (
        countries(spark, database)
        == {"Kept": spark.table(f"{database}.laureates").count()}
        == {"Kept": 5}
    )
    assert lake.crawler(spark, database).dates() == ["2025-03-01", "2025-03-03"]

    files_before_rerun = read_file_bytes(lake.root)
    assert erasure.erase_people(lake, database, ids_df, retired_path).collect() == []
    assert read_file_bytes(lake.root) == files_before_rerun


def test_single_error_file_is_decoded_once_and_in_parallel(spark, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    records = [
        make_country_record("X", **{"Laureate ID": person_id})
        for person_id in range(200)
    ]
    rows = [
        {"error_type": "failed", "data": data}
        for data in [*map(b64, records), b64("[]"), "?", None]
    ]
    datasets.write_rows(
        support.make_df(spark, "failed_records", rows), lake.errors, "error_type"
    )
    assert len(list_data_files(Path(lake.errors))) == 1

    errors_df = erasure._read_error_rows(spark, lake.errors)
    assert to_multiset(errors_df.select("text")) == to_multiset(
        zip([*records, "[]", None, None])
    )
    num_partitions = errors_df.select(F.spark_partition_id()).distinct().count()
    assert num_partitions == spark.sparkContext.defaultParallelism

    matched_df = erasure._with_person_id(errors_df, erasure.PERSON_KEY).filter(
        "person = '7'"
    )
    # The plan decodes once for regular records and once in the scan for edge-case records.
    assert (
        matched_df._jdf.queryExecution().optimizedPlan().toString().count("unbase64(")
        == 2
    )

    zones.append_lines(make_raw_lines_df(spark, 1, records[0], "{"), lake.raw)
    assert to_multiset(erasure.count_stored_rows(spark, lake)) == to_multiset(
        [("errors", "failed", 203, 3), ("raw", "2025-03-01", 2, 1)]
    )
