"""Split JSON arrays that are too large for one task into smaller arrays.

A file is read in parallel, one block per task, as chunks that each end in a closing brace. Whether a
brace ends a record depends on the preceding quotes and brackets. Each block therefore computes its nesting
depth twice, assuming it starts outside a string and inside one, and prefix sums over the preceding
blocks determine which applies. No task processes more than one block or output part.

Nothing is validated here: a file is a strict JSON array if and only if all of its parts are.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from awardlake.functions.json_text import BAD_JSON, NOT_ARRAY
from awardlake.sources.scratch import materialize_lookup_table, materialize

UNTERMINATED_RECORD = "endless_record"

FILE_KEYS = ["file_path", "modified_at"]


@dataclass(frozen=True)
class SplitConfig:
    """Files larger than ``whole_bytes`` are split at record boundaries into parts of about ``part_bytes``.

    An unmatched quote can make the rest of a file look like a single record. To avoid loading that into
    one task, a file with no record boundary for ``record_bytes`` is reported as ``UNTERMINATED_RECORD``.
    """

    whole_bytes: int = 64 << 20
    part_bytes: int = 1 << 20
    record_bytes: int = 512 << 20


def file_prefix_sum(value: Column | str, order_by: str) -> Column:
    """Sum ``value`` over a file's preceding rows. The input should have one row per block or part."""
    return F.coalesce(F.sum(value).over(_preceding_rows_window(order_by)), F.lit(0))


def _preceding_rows_window(order_by: str):
    return (
        Window.partitionBy("file_path")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _depth_change(without_escapes: Column) -> Column:
    without_strings = F.regexp_replace(without_escapes, r'"[^"]*+"?', "")
    return F.regexp_count(without_strings, F.lit(r"[\[\x7b]")) - F.regexp_count(
        without_strings, F.lit(r"[\]\x7d]")
    )


def _with_block_running_totals(chunks_df: DataFrame) -> DataFrame:
    """Add each chunk's running totals within its block: ``bytes``, ``quotes`` and both candidate depths."""
    without_escapes = F.regexp_replace("text", r"(?s)\\.", "")
    chunk_metrics = {
        "size": F.octet_length("text"),
        "own_quotes": F.regexp_count(without_escapes, F.lit('"')),
        "outside": _depth_change(without_escapes),
        "inside": _depth_change(F.concat(F.lit('"'), without_escapes)),
    }
    running_window = (
        Window.partitionBy("file_path", "block")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    metrics_df = chunks_df.withColumns(chunk_metrics).withColumns(
        {
            "bytes": F.sum("size").over(running_window),
            "quotes": F.sum("own_quotes").over(running_window),
        }
    )
    follows_odd_quotes = "(quotes - own_quotes) % 2 = 1"
    running_totals_df = metrics_df.select(
        *FILE_KEYS,
        *["file_size", "block", "text", "bytes", "quotes"],
        F.sum(F.expr(f"IF({follows_odd_quotes}, inside, outside)"))
        .over(running_window)
        .alias("from_outside"),
        F.sum(F.expr(f"IF({follows_odd_quotes}, outside, inside)"))
        .over(running_window)
        .alias("from_inside"),
        F.expr(r"block = 0 AND bytes = size AND text RLIKE r'\A\s*+\[' AS opens_array"),
    )
    return materialize(running_totals_df, "array-pieces")


def _with_file_running_totals(chunks_df: DataFrame) -> DataFrame:
    """Add each chunk's end offset within its file (``bytes``) and an ``ends_record`` flag."""
    running_totals_df = _with_block_running_totals(chunks_df)
    block_totals_df = running_totals_df.groupBy("file_path", "block").agg(
        *[
            F.max_by(name, "bytes").alias(name)
            for name in ("bytes", "quotes", "from_outside", "from_inside")
        ]
    )
    depth = F.expr("IF(in_string = 1, from_inside, from_outside)")
    block_offsets_df = block_totals_df.withColumn(
        "in_string", file_prefix_sum("quotes", "block") % 2
    ).select(
        *["file_path", "block", "in_string"],
        file_prefix_sum("bytes", "block").alias("start"),
        file_prefix_sum(depth, "block").alias("start_depth"),
    )
    ends_record = F.expr("(in_string + quotes) % 2 = 0") & (
        F.col("start_depth") + depth == 1
    )
    joined_df = running_totals_df.join(
        materialize_lookup_table(block_offsets_df, "block-starts"),
        ["file_path", "block"],
    )
    return joined_df.withColumns(
        {"bytes": F.expr("start + bytes"), "ends_record": ends_record}
    )


def split_arrays(
    chunks_df: DataFrame, split_config: SplitConfig = SplitConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return the ``content`` of each zero-based ``part``, and the ``problem`` of each file that cannot be split.

    ``chunks_df`` is the output of ``drop_folder.read_array_chunks``. Each part is a standalone array. Every
    part but the first starts with ``[]``, a placeholder for the last element of the previous part. A file
    that does not start with an array is reported as ``not_array``, regardless of any other errors.
    """
    bucketed_df = _with_file_running_totals(chunks_df).withColumn(
        "stretch", F.expr(f"bytes DIV {split_config.part_bytes}")
    )
    # Split at the first record boundary in each byte range ("stretch").
    byte_ranges_df = bucketed_df.groupBy(*FILE_KEYS, "file_size", "stretch").agg(
        F.min(F.when(F.col("ends_record"), F.col("bytes"))).alias("cut"),
        F.max("bytes").alias("reach"),
        F.max("opens_array").alias("opens_array"),
    )
    file_window = Window.partitionBy("file_path")
    preceding_window = _preceding_rows_window("stretch")
    bytes_since_split = F.coalesce("cut", "reach") - F.coalesce(
        F.max("cut").over(preceding_window), F.lit(0)
    )
    # Only the last chunk's closing brace is synthetic. Any other byte count means an extra brace or byte order mark.
    problem = (
        F.when(~F.max("opens_array").over(file_window), NOT_ARRAY)
        .when(F.max("reach").over(file_window) != F.col("file_size") + 1, BAD_JSON)
        .when(
            F.max("uncut_bytes").over(file_window)
            > split_config.record_bytes + split_config.part_bytes,
            UNTERMINATED_RECORD,
        )
    )
    range_stats_df = byte_ranges_df.withColumns(
        {
            "uncut_bytes": bytes_since_split,
            "cuts_before": F.count("cut").over(preceding_window),
        }
    )
    split_points_df = materialize_lookup_table(
        range_stats_df.select(
            *FILE_KEYS, "stretch", "cut", "cuts_before", problem.alias("problem")
        ),
        "cuts",
    )

    valid_chunks_df = bucketed_df.join(split_points_df, [*FILE_KEYS, "stretch"]).filter(
        "problem IS NULL"
    )
    parts_df = valid_chunks_df.groupBy(
        *FILE_KEYS, F.expr("cuts_before + IF(bytes > cut, 1, 0) AS part")
    ).agg(
        F.expr(
            "array_join(sort_array(collect_list(struct(bytes, text))).text, '') AS text"
        ),
        F.expr("max(bytes > file_size) AS is_last"),
    )
    content = "IF(part > 0, '[[]', '') || IF(is_last, left(text, length(text) - 1), text || ']') AS content"
    unsplittable_df = (
        split_points_df.filter("problem IS NOT NULL")
        .select(*FILE_KEYS, "problem")
        .distinct()
    )
    return parts_df.selectExpr(*FILE_KEYS, "part", content), unsplittable_df
