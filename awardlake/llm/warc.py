"""Read and write WARC 1.1 web archives with Zstandard dictionary compression.

An archive starts with a skippable frame containing a dictionary trained on its first records.
Each record is a separate frame, so it can be decompressed independently while still benefiting from
content shared across pages. This is the ``.warc.zst`` format of the International Internet
Preservation Consortium.

I/O goes through Spark's own writer and reader, so any Hadoop-compatible file system works and output
from a lost executor is never committed. Each archive is held entirely in memory, and ends with an
empty skippable frame that marks it as complete.

Null HTML is written as an empty payload, and a null URL as ``about:blank``. A revisit record only
refers to a smaller ``page_id``, so pages with a null id and duplicates of the original row are written
as response records. Other columns are ignored, and an empty table produces an empty manifest. A page
is never split across records, regardless of its size.
"""

import io
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from awardlake.llm.batches import SLICE_BYTES, map_slices
from awardlake.llm.corpus import sanitize_text
from awardlake.sources import files
from awardlake.sources.scratch import materialize_lookup_table

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 128 << 20
DICTIONARY_BYTES = 110 << 10

# Header of the skippable dictionary frame: the magic number, then the content length.
_DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER = struct.Struct("<II")
_END_MARKER = _FRAME_HEADER.pack(0x184D2A50, 0)
_SUFFIX = ".warc.zst"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_SAMPLE_BYTES = 4 << 20
_MIN_SAMPLES = 16
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "archive": pa.string(),
    }
)


def _serialize_header(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join([*lines, "", ""]).encode()


def _read_header(stream: BinaryIO) -> dict[str, str]:
    lines = iter(lambda: stream.readline().decode().rstrip("\r\n"), "")
    return {name: value for name, _, value in (line.partition(": ") for line in lines)}


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _serialize_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    digest = page["digest"]
    original_id = page["refers_to"]
    http_header = _serialize_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": page["size"]},
    )
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original_id, digest),
        "Refers-To-Page-ID": original_id,
    }
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;="
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
        **({} if original_id is None else revisit_fields),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + len(payload),
    }
    return _serialize_header("WARC/1.1", fields) + http_header + payload + b"\r\n\r\n"


def _take_records(records: Iterator[bytes], remaining_bytes: int) -> Iterator[bytes]:
    """Yield records until their total size reaches or exceeds ``remaining_bytes``."""
    while remaining_bytes > 0 and (record := next(records, None)):
        remaining_bytes -= len(record)
        yield record


def _compress_frames(
    samples: list[bytes], remaining_records: Iterator[bytes]
) -> Iterator[bytes]:
    dictionary_size = min(max(sum(map(len, samples)) // 20, 1024), DICTIONARY_BYTES)
    # Dictionary training fails with too few samples, so repeat the records of a small archive.
    training_samples = [sample[:DICTIONARY_BYTES] for sample in samples] * -(
        -_MIN_SAMPLES // len(samples)
    )
    dictionary = zstandard.train_dictionary(
        dictionary_size, training_samples, k=500, d=8
    )
    compressed_dictionary = zstandard.compress(dictionary.as_bytes())
    yield _FRAME_HEADER.pack(
        _DICTIONARY_MAGIC, len(compressed_dictionary)
    ) + compressed_dictionary
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    yield from map(compressor.compress, chain(samples, remaining_records))


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    df = pages.select(
        F.col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).alias("size"),
        F.sha2(payload, 256).alias("digest"),
    )
    by_digest = df.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
    duplicates = by_digest.agg(
        F.min("page_id").alias("first"), F.count("*").alias("copies")
    ).where("copies > 1")
    is_revisit = F.col("page_id") > F.col("first")
    return df.join(
        materialize_lookup_table(duplicates.drop("copies"), "originals"),
        "digest",
        "left",
    ).withColumns(
        {
            "refers_to": F.when(is_revisit, F.col("first")),
            "payload": F.when(is_revisit, b"").otherwise(F.col("payload")),
        }
    )


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` as ``.warc.zst`` files to the new directory ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes
    a response record and the others become revisit records. A new archive is started once the
    uncompressed records reach ``archive_bytes``.
    """
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _serialize_record(page, date)
            for batch in batches
            for page in batch.to_pylist()
        )
        while samples := list(
            _take_records(records, min(_SAMPLE_BYTES, archive_bytes))
        ):
            remaining_records = _take_records(
                records, archive_bytes - sum(map(len, samples))
            )
            yield pa.record_batch(
                {"archive": [b"".join(_compress_frames(samples, remaining_records))]}
            )

    records_df = _with_revisit_references(pages, min_revisit_bytes)
    archives = map_slices(
        records_df, build_archives, "archive binary", sized_by="payload"
    )
    # The text writer outputs each value's bytes unchanged, followed by the line separator.
    writer = archives.select(F.col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(path, compression="none", lineSep=_END_MARKER.decode("ascii"))
    _rename_archive_files(pages.sparkSession, path)


def _rename_archive_files(spark: SparkSession, path: str) -> None:
    """Rename the output files to ``.warc.zst``, skipping any empty file from a task with no rows."""
    output_files = [f"{path}/{name}" for name in files.list_data_files(spark, path)]
    non_empty_files = [file for file in output_files if files.total_bytes(spark, file)]
    files.move_all(
        spark,
        [(file, file.removesuffix(".txt") + _SUFFIX) for file in non_empty_files],
        must_arrive=True,
    )


def _read_records(archive: BinaryIO) -> Iterator[dict]:
    magic, length = _FRAME_HEADER.unpack(archive.read(_FRAME_HEADER.size))
    if magic != _DICTIONARY_MAGIC:
        raise ValueError("The archive does not start with a dictionary")
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive.read(length))
    )
    reader = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
        archive, read_across_frames=True
    )
    stream = io.BufferedReader(reader)
    while fields := _read_header(stream):
        block = io.BytesIO(stream.read(int(fields["Content-Length"])))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError("A record is cut off")
        http_fields = _read_header(block)
        page_id = fields.get("Page-ID")
        refers_to = fields.get("Refers-To-Page-ID")
        yield {
            "page_id": page_id and int(page_id),
            "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"],
            "refers_to": refers_to and int(refers_to),
            "payload_bytes": int(http_fields["Content-Length"]),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "payload": None if refers_to else block.read(),
        }


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all WARC records under ``path``, which may be a glob. Corrupt archives raise an error.

    ``payload_bytes`` and ``payload_digest`` come from the headers. Revisit records have both, but
    their ``payload`` is null; use ``refers_to`` to look it up on the original page.
    """

    def read_archive(file_name: str, content: bytes) -> Iterator[pa.RecordBatch]:
        if not content.endswith(_END_MARKER):
            raise ValueError(f"{file_name} is cut off")
        batch, batch_bytes = [], 0
        for record in _read_records(io.BytesIO(content)):
            batch.append(record | {"archive": file_name})
            batch_bytes += record["payload_bytes"] + len(record["url"])
            if batch_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(batch, _RECORD_SCHEMA)
                batch, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(batch, _RECORD_SCHEMA)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from read_archive(row["file_name"], row["content"])

    archives = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*{_SUFFIX}", recursiveFileLookup=True
    )
    contents_df = archives.select("_metadata.file_name", "content")
    return map_slices(
        contents_df,
        read_batches,
        from_arrow_schema(_RECORD_SCHEMA).toDDL(),
        sized_by="content",
    )
