"""Tests for files and lines that Spark's readers would silently skip or alter. All data is synthetic."""

from awardlake.plans import compaction
from awardlake.sources import zones
from awardlake.sources.drop_folder import stream_source_files
from tests.support import to_multiset

BOM_RECORD = '\ufeff{"Year": 1901}'


def raw_lines(spark, dated_lines):
    rows = [
        ("lines.json", line_number, *dated_line)
        for line_number, dated_line in enumerate(dated_lines, 1)
    ]
    return spark.createDataFrame(
        rows,
        f"file_name STRING, line_number INT, {zones.DATE_COLUMN} STRING, line STRING",
    )


def test_compaction_preserves_bom_on_every_line(spark, tmp_path):
    lines_by_date = {
        "2025-03-01": [BOM_RECORD, BOM_RECORD],
        "2025-03-02": [BOM_RECORD, "{}"],
        "2025-03-03": ["{}"],
    }
    lines = [
        (date, line)
        for date, partition_lines in lines_by_date.items()
        for line in partition_lines
    ]
    compaction.compact(raw_lines(spark, lines), str(tmp_path / "zone"))
    assert to_multiset(
        zones.read_lines(spark, str(tmp_path / "zone")).drop("file_name")
    ) == to_multiset(lines)


def test_append_lines_preserves_bom(spark, tmp_path):
    lines = [("2025-03-01", BOM_RECORD), ("2025-03-01", "{}")]
    zones.append_lines(raw_lines(spark, lines), str(tmp_path / "zone"))
    assert to_multiset(
        zones.read_lines(spark, str(tmp_path / "zone")).drop("file_name")
    ) == to_multiset(lines)


def test_stream_source_files_logs_hidden_and_empty_files(spark, tmp_path, caplog):
    (tmp_path / "empty.json").touch()
    (tmp_path / "_hidden.json").write_text("[{}]")
    (tmp_path / "good.json").write_text("[{}]")
    stream_source_files(spark, str(tmp_path))
    assert sorted(message.rpartition("/")[2] for message in caplog.messages) == [
        "_hidden.json is not published, as its name is hidden",
        "empty.json is not published, as it is empty",
    ]
