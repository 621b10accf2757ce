import io
import struct
from datetime import datetime, timezone

import pytest
import zstandard
from pyspark import TaskContext
from pyspark.sql import functions as F

from awardlake.llm import duckdb_sql, queries
from awardlake.llm.warc import read_archives, write_archives
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    PAGES_SCHEMA,
    to_sorted_tuples,
    query_duckdb,
    generate_text,
    table,
    write_corpus,
)

CAPTURED_AT = datetime(2025, 3, 1, tzinfo=timezone.utc)


def make_html_page(seed: int) -> str:
    return f"<html><head><title>{generate_text(0, 60)}</title></head><body>{generate_text(seed, 20)}</body></html>"


# The last row's URL and payload are crafted to look like WARC headers.
ROWS = [
    *[(i, f"http://example.org/{i}", text) for i, text in enumerate(EDGE_CASE_TEXTS)],
    *[(100 + i, f"http://example.org/p{i}", make_html_page(i % 60)) for i in range(90)],
    *[(200 + i, None, "é" * 50) for i in range(2)],
    *[(210 + i, "", "x" * 99) for i in range(2)],
    *[
        (None, "http://example.org/none", make_html_page(1)),
        (100, "http://example.org/p0", make_html_page(0)),
    ],
    (-5, "http://example.org/big", generate_text(1, 1_000_000)),
    (
        300,
        "http://example.org/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
    ),
]


@pytest.mark.parametrize("rows", [ROWS, ROWS[:1], []])
def test_archived_pages_match_sql(spark, tmp_path, rows):
    pages_df = table(spark, rows, PAGES_SCHEMA).withColumns(
        {"digest": F.lit(1), "payload": F.lit(2)}
    )
    result_df = queries.archived_pages(spark, write_corpus(tmp_path, pages=pages_df))
    assert to_sorted_tuples(result_df) == query_duckdb(
        duckdb_sql.ARCHIVED_PAGES, pages=pages_df
    )


def test_payloads_round_trip_through_size_limited_archives(spark, tmp_path):
    path = str(tmp_path / "with space%")
    write_archives(table(spark, ROWS, PAGES_SCHEMA), path, archive_bytes=10_000)
    records = read_archives(spark, path).collect()
    payloads = {
        record.page_id: record.payload
        for record in records
        if record.record_type == "response"
    }
    restored = [
        (record.page_id, payloads[record.refers_to or record.page_id])
        for record in records
    ]
    assert to_sorted_tuples(restored) == to_sorted_tuples(
        (page_id, (html or "").encode()) for page_id, _, html in ROWS
    )
    assert len({record.archive for record in records}) > 6


def test_each_record_is_an_independent_zstd_frame_with_shared_dictionary(
    spark, tmp_path
):
    rows = [(i, f"http://example.org/{i}", make_html_page(i)) for i in range(300)]
    write_archives(
        table(spark, rows, PAGES_SCHEMA).coalesce(1), str(tmp_path / "out"), CAPTURED_AT
    )
    (archive,) = (tmp_path / "out").rglob("*.warc.zst")
    stream = io.BytesIO(archive.read_bytes())
    magic, length = struct.unpack("<II", stream.read(8))
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(stream.read(length))
    )
    assert magic == 0x184D2A5D and dictionary.dict_id()

    remaining, records = stream.read(), []
    while remaining != struct.pack("<II", 0x184D2A50, 0):
        decompressor = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        records.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert len(records) == len(rows)
    assert all(
        record.startswith(b"WARC/1.1\r\n") and record.endswith(b"</html>\r\n\r\n")
        for record in records
    )
    assert b"WARC-Date: 2025-03-01T00:00:00Z\r\n" in records[0]
    assert archive.stat().st_size < 0.5 * sum(
        len(zstandard.compress(record)) for record in records
    )

    (tmp_path / "short.warc.zst").write_bytes(stream.getvalue()[:-300])
    with pytest.raises(Exception, match="cut off"):
        read_archives(spark, str(tmp_path / "short.warc.zst")).collect()


def test_archives_round_trip_on_hadoop_only_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.crawls.link./mounted", tmp_path.as_uri()
    )
    rows = [(i, f"http://example.org/{i}", make_html_page(i)) for i in range(50)]
    write_archives(table(spark, rows, PAGES_SCHEMA), "viewfs://crawls/mounted/out")
    records_df = read_archives(spark, "viewfs://crawls/mounted/out")
    assert to_sorted_tuples(
        records_df.selectExpr("page_id", "url", "string(payload)")
    ) == to_sorted_tuples(rows)


def test_task_retry_does_not_duplicate_records(spark, tmp_path):
    @F.udf("string")
    def build_url_or_fail(page_id):
        if page_id == 24_000 and TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")
        return f"http://example.org/{page_id}"

    pages_df = spark.range(25_000, numPartitions=1).select(
        F.col("id").alias("page_id"),
        build_url_or_fail("id").alias("url"),
        F.col("id").cast("string").alias("html"),
    )
    write_archives(pages_df, str(tmp_path / "out"), archive_bytes=1 << 20)
    counts_df = read_archives(spark, str(tmp_path / "out")).agg(
        F.count("*"), F.count_distinct("page_id")
    )
    assert tuple(counts_df.first()) == (25_000, 25_000)
