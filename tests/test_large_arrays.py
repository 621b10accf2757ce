"""Test splitting large JSON arrays across tasks. All records, including corrupted ones, are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from awardlake.operators.large_arrays import (
    UNTERMINATED_RECORD,
    SplitConfig,
    split_arrays,
)
from awardlake.plans import producer
from awardlake.sources import message_folder, settings
from awardlake.sources.drop_folder import read_array_chunks
from tests.support import to_multiset

JSON_DELIMITER_STRINGS = ['"},{"', "}", "}}]", "[{", "\\", '\\"}', "é}\n", ""]


@pytest.fixture
def small_blocks(spark):
    conf = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.files.maxPartitionNum": "8",
    }
    with settings.preferring(spark, conf):
        yield


def array_text(seed: int, size: int = 25) -> str:
    rng = random.Random(seed)

    def make_value(depth: int):
        if depth == 0 or rng.random() < 0.5:
            return rng.choice([*JSON_DELIMITER_STRINGS, None, 1.5, True])
        return rng.choice(
            [
                [make_value(depth - 1), make_value(depth - 1)],
                {rng.choice(JSON_DELIMITER_STRINGS): make_value(depth - 1)},
            ]
        )

    elements = [
        (
            {"Category": make_value(1), "Rest": make_value(4)}
            if rng.random() < 0.8
            else make_value(3)
        )
        for _ in range(size)
    ]
    return json.dumps(elements, indent=rng.choice([None, 1]), ensure_ascii=False)


def damaged(seed: int) -> bytes:
    rng = random.Random(seed)
    content = array_text(seed).encode()
    offset = rng.randrange(1, len(content))
    return (
        content[:offset]
        + rng.choice([b"", b'"', b"}", b"]", b",", b"\xff"])
        + content[offset + rng.randrange(2) :]
    )


def published(spark, input_dir, stream_dir, split_config: SplitConfig):
    producer.publish(spark, str(input_dir), str(stream_dir), splitting=split_config)
    messages_df = message_folder.read_messages(spark, str(stream_dir)).orderBy(
        "file_path", "sequence_number"
    )
    unreadable_df = message_folder.read_unreadable_files(spark, str(stream_dir)).select(
        "file_path", "status"
    )
    return messages_df.select(
        "file_path", "position", "partition_key", "payload"
    ).collect(), to_multiset(unreadable_df)


def test_split_and_unsplit_files_publish_identical_output(
    spark, tmp_path, small_blocks
):
    long_record = json.dumps({"Rest": "}," * 1500})
    deep_record = '{"a":' * 1200 + "1" + "}" * 1200
    texts = [
        *map(array_text, range(8)),
        *[
            f"[{long_record},{deep_record},{long_record}]\r\n",
            "[]",
            " [1, 2] ",
            "[{}]",
            '{"a": {}, "b": {}}',
        ],
        *[
            f"[{long_record}{suffix}"
            for suffix in (
                "",
                "]}",
                "][]",
                ",]",
                ".5,{}]",
                "{}]",
                ',{"a":1,"a":2}]',
                ',{"a":1',
            )
        ],
        "\N{BYTE ORDER MARK}[{}]",
    ]
    (input_dir := tmp_path / "in put").mkdir()
    for index, content in enumerate(
        [*(text.encode() for text in texts), *map(damaged, range(24))]
    ):
        (input_dir / f"{index} + 100%.json").write_bytes(content)

    messages, unreadable_files = published(
        spark, input_dir, tmp_path / "whole", SplitConfig()
    )
    assert len(messages) > 200 and len(unreadable_files) > 20
    assert published(
        spark, input_dir, tmp_path / "cut", SplitConfig(whole_bytes=2, part_bytes=200)
    ) == (messages, unreadable_files)


def test_reads_file_in_multiple_blocks_with_bounded_part_size(
    spark, tmp_path, small_blocks
):
    (tmp_path / "good.json").write_text(array_text(1, 300))
    (tmp_path / "stray-quote.json").write_text(
        '[{"a": "1"", "b": 2}' + ', {"a": 1}' * 500 + "]"
    )
    chunks_df = read_array_chunks(spark, str(tmp_path), 0)
    assert chunks_df.select("block").distinct().count() > 15

    parts_df, unsplittable_df = split_arrays(
        chunks_df, SplitConfig(part_bytes=1000, record_bytes=2000)
    )
    part_count, max_part_bytes = parts_df.agg(
        F.count("*"), F.max(F.octet_length("content"))
    ).first()
    assert part_count > 10 and max_part_bytes < 2000
    assert [
        (row.file_path.rpartition("/")[2], row.problem)
        for row in unsplittable_df.collect()
    ] == [("stray-quote.json", UNTERMINATED_RECORD)]
