"""Convert input files to keyed messages."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from awardlake.functions import json_text, unusual_json
from awardlake.functions.quoting import identifier, literal
from awardlake.functions.times import utc_now
from awardlake.operators.groups import with_group_aggregate
from awardlake.operators.large_arrays import (
    FILE_KEYS,
    SplitConfig,
    split_arrays,
    file_prefix_sum,
)
from awardlake.operators.records import (
    KNOWN_KEYS,
    RECORD_COLUMN,
    with_pushdown_barrier,
    record_from_members_sql,
    with_fields,
    with_record,
)
from awardlake.operators.second_look import FALLBACK_COLUMN, apply_fallback
from awardlake.sources import message_folder, scratch

# Default values the producer reports for keys missing from a record.
DEFAULTS = {"year": "N/A", "category": "Unknown", "full_name": "Unknown"}

AWARD_KEYS = ("year", "category", "full_name")

_ROUTING_FIELD = KNOWN_KEYS["category"]
_IS_FULLY_SPLIT = "try_element_at(texts, -1) <=> ''"


def routing_key(category: str = "category") -> Column:
    """Return the message key. Unlike ``with_defaulted_fields``, this also replaces an explicit null category."""
    return F.coalesce(category, F.lit(DEFAULTS["category"]))


def _record_type(only_key: str | None) -> str:
    """Return the record's SQL type. With ``only_key``, it is a single-field struct, which is far cheaper to build."""
    return (
        f"STRUCT<{identifier(only_key)}: VARIANT>"
        if only_key
        else json_text.RECORD_TYPE
    )


def _parse(source_files: DataFrame, only_key: str | None) -> DataFrame:
    """Add each file's ``problem``, or its ``records`` and ``texts``. ``refused`` flags files for the fallback parser."""
    elements_df = with_pushdown_barrier(
        source_files, "texts", json_text.extract_array_elements("content")
    )
    array_sql = json_text.values(
        "content", f"ARRAY<{_record_type(only_key)}>", is_balanced=_IS_FULLY_SPLIT
    )
    parsed_df = with_pushdown_barrier(
        elements_df, "parsed", F.when(F.is_valid_utf8("content"), F.expr(array_sql))
    )
    records = F.expr(json_text.single_value("parsed"))
    problem = F.when(
        ~F.expr(json_text.is_single_value("parsed")), json_text.BAD_JSON
    ).when(records.isNull(), json_text.NOT_ARRAY)
    is_parsed = records.isNotNull() & F.expr(_IS_FULLY_SPLIT)
    needs_fallback = ~is_parsed & F.expr(
        json_text.needs_fallback_parser("content")
    ).eqNullSafe(True)
    return parsed_df.withColumns(
        {"records": records, "problem": problem, "refused": needs_fallback}
    ).drop("parsed")


def _filter_spark_parsed(parsed_files: DataFrame) -> DataFrame:
    return parsed_files.filter("NOT refused").drop("refused")


def _parse_with_fallback(source_files: DataFrame, only_key: str | None) -> DataFrame:
    """Parse only the files that exceed Spark's depth or length limits, with the same columns as the fast path."""
    unparsed_df = _parse(
        source_files.filter(json_text.needs_fallback_parser("content")), only_key
    ).filter("refused")
    fallback_df = apply_fallback(
        unparsed_df.select(source_files.columns),
        "content",
        unusual_json.read_file,
        unusual_json.FILE_TYPE,
    )
    fallback_sql = record_from_members_sql("element.members")
    if only_key:
        fallback_sql = (
            f"named_struct({literal(only_key)}, {fallback_sql}[{literal(only_key)}])"
        )
    fast_path_sql = (
        f"try_cast(try_parse_json(element.text) AS {_record_type(only_key)})"
    )
    parsed_columns = {
        "records": F.expr(
            f"transform({FALLBACK_COLUMN}.elements, element -> nvl2(element.members, {fallback_sql}, {fast_path_sql}))"
        ),
        "texts": F.col(f"{FALLBACK_COLUMN}.elements.text"),
        "problem": F.col(f"{FALLBACK_COLUMN}.problem"),
    }
    return fallback_df.withColumns(parsed_columns).drop(FALLBACK_COLUMN)


def _split_and_parse(
    source_files: DataFrame, only_key: str | None = None
) -> tuple[DataFrame, DataFrame]:
    return _filter_spark_parsed(_parse(source_files, only_key)), _parse_with_fallback(
        source_files, only_key
    )


def with_file_records(source_files: DataFrame) -> DataFrame:
    """Add each file's parsed ``records`` (null for non-object elements), or its ``problem`` if it is unreadable."""
    fast_path_df, fallback_df = _split_and_parse(source_files)
    return fast_path_df.unionByName(fallback_df).drop("texts")


def _explode_elements(parsed_files: DataFrame) -> DataFrame:
    """Explode files into one row per array element, and at least one per file. ``record`` is null for non-objects."""
    elements = F.arrays_zip(
        F.col("records").alias(RECORD_COLUMN), F.col("texts").alias("payload")
    )
    metadata_columns = [
        name
        for name in parsed_files.columns
        if name not in ("content", "records", "texts")
    ]
    exploded_df = parsed_files.select(
        *metadata_columns, F.posexplode_outer(elements).alias("position", "element")
    )
    return exploded_df.select(*metadata_columns, "position", "element.*")


def source_records(source_files: DataFrame) -> DataFrame:
    """Return one row per object in each readable file, with its ``position``, ``record`` and raw ``payload``."""
    fast_path_df, fallback_df = map(_explode_elements, _split_and_parse(source_files))
    return (
        fast_path_df.unionByName(fallback_df)
        .filter(F.isnotnull(RECORD_COLUMN))
        .drop("problem")
    )


def to_messages(records_df: DataFrame) -> DataFrame:
    """Convert records with a ``category`` column to the message folder's schema."""
    return _message_rows(records_df, routing_key(), F.lit(message_folder.RECORDS_DIR))


def _file_messages(parsed_files: DataFrame, at_file_time: bool = False) -> DataFrame:
    is_unreadable = F.col("problem").isNotNull()
    publishable_df = with_fields(
        _explode_elements(parsed_files).filter(
            F.isnotnull(RECORD_COLUMN) | is_unreadable
        ),
        "payload",
        ["category"],
    )
    topic = F.when(is_unreadable, message_folder.UNREADABLE_FILES_DIR).otherwise(
        message_folder.RECORDS_DIR
    )
    payloads_df = publishable_df.withColumn(
        "payload", F.when(~is_unreadable, F.col("payload"))
    )
    return _message_rows(
        payloads_df, F.coalesce("problem", routing_key()), topic, at_file_time
    )


def messages_and_notices(
    source_files: DataFrame, at_file_time: bool = False
) -> DataFrame:
    """Build a message per record and an error notice per unreadable file, from batch or streaming input.

    ``arrived_at`` is the current time, or the file's modification time if ``at_file_time`` is set.
    """
    fast_path_df, fallback_df = (
        _file_messages(df, at_file_time)
        for df in _split_and_parse(source_files, _ROUTING_FIELD)
    )
    return fast_path_df.unionByName(fallback_df)


def iter_message_batches(source_files: DataFrame) -> Iterator[DataFrame]:
    """Yield ``messages_and_notices`` in batches. The caller must write each batch before requesting the next.

    Writing the first batch counts the files that need the fallback parser. The input is rescanned only if any do.
    """
    parsed_df = _parse(source_files, _ROUTING_FIELD).observe(
        observation := Observation(), F.count_if("refused").alias("refused")
    )
    yield _file_messages(_filter_spark_parsed(parsed_df))
    if observation.get.get("refused", True):
        yield _file_messages(_parse_with_fallback(source_files, _ROUTING_FIELD))


def large_array_messages(chunks_df: DataFrame, split_config: SplitConfig) -> DataFrame:
    """Build ordered ``messages_and_notices`` for chunked files. One unreadable part makes its whole file unreadable."""
    parts_df, unsplittable_df = split_arrays(chunks_df, split_config)
    fast_path_df, fallback_df = map(
        _explode_elements, _split_and_parse(parts_df, _ROUTING_FIELD)
    )
    is_closing_bracket = F.col("payload").eqNullSafe("") & F.isnull("problem")
    elements_df = with_fields(
        fast_path_df.filter(~is_closing_bracket).unionByName(fallback_df),
        "payload",
        ["category"],
    )
    elements_df = elements_df.withColumn(
        "payload", F.when(F.isnotnull(RECORD_COLUMN), F.col("payload"))
    ).drop(RECORD_COLUMN)
    elements_df = scratch.materialize(elements_df, "array-elements")

    part_sizes_df = elements_df.groupBy(*FILE_KEYS, "part").agg(
        F.max("position").alias("last"), F.max("problem").alias("problem")
    )
    problem = F.min("problem").over(Window.partitionBy("file_path")).alias("problem")
    offsets_df = part_sizes_df.select(
        *FILE_KEYS,
        "part",
        file_prefix_sum("last", "part").cast("int").alias("start"),
        problem,
    )
    offsets_df = scratch.materialize_lookup_table(offsets_df, "part-starts")
    valid_df = (
        elements_df.drop("problem")
        .join(offsets_df, [*FILE_KEYS, "part"])
        .filter("problem IS NULL AND payload IS NOT NULL")
    )
    messages_df = to_messages(
        valid_df.withColumn("position", F.expr("start + position"))
    )

    unreadable_df = unsplittable_df.union(
        offsets_df.filter("problem IS NOT NULL AND part = 0").select(
            unsplittable_df.columns
        )
    )
    unreadable_df = unreadable_df.withColumns(
        dict.fromkeys(["payload", "position"], F.lit(None))
    )
    notices_df = _message_rows(
        unreadable_df, F.col("problem"), F.lit(message_folder.UNREADABLE_FILES_DIR)
    )
    return messages_df.unionByName(notices_df).orderBy(
        message_folder.TOPIC, "file_path", "position"
    )


def line_messages_and_notices(
    lines: DataFrame, at_file_time: bool = False
) -> DataFrame:
    """Build messages and error notices from JSON Lines. The notice for an invalid line has that line as its payload."""
    parsed_df = with_fields(
        with_record(lines.withColumnRenamed("line", "payload"), "payload"),
        "payload",
        ["category"],
    )
    topic = F.when(F.isnull("error_type"), message_folder.RECORDS_DIR).otherwise(
        message_folder.UNREADABLE_FILES_DIR
    )
    # Files are read in independent splits, so line numbers are not available.
    with_position_df = parsed_df.withColumn("position", F.lit(None).cast("int"))
    return _message_rows(
        with_position_df, F.coalesce("error_type", routing_key()), topic, at_file_time
    )


def input_messages(df: DataFrame, at_file_time: bool = False) -> DataFrame:
    """Build messages and error notices from whole files or JSON Lines, depending on the columns of ``df``."""
    return (
        line_messages_and_notices if "line" in df.columns else messages_and_notices
    )(df, at_file_time)


def _message_rows(
    df: DataFrame, key: Column, topic: Column, at_file_time: bool = False
) -> DataFrame:
    return df.select(
        key.alias("partition_key"),
        "payload",
        (F.col("modified_at") if at_file_time else utc_now()).alias("arrived_at"),
        utc_now().alias("published_at"),
        "file_path",
        "position",
        topic.alias(message_folder.TOPIC),
    )


def with_defaulted_fields(records_df: DataFrame) -> DataFrame:
    """Add year, category and name, using defaults for missing keys but preserving explicit nulls."""

    def apply_default(column: str) -> Column:
        is_missing = ~F.map_contains_key(RECORD_COLUMN, KNOWN_KEYS[column])
        return F.coalesce(column, F.when(is_missing, DEFAULTS[column]))

    fields_df = with_fields(records_df, "payload", list(DEFAULTS))
    return fields_df.withColumns({column: apply_default(column) for column in DEFAULTS})


def find_new_awards(records_df: DataFrame, laureates_df: DataFrame) -> DataFrame:
    """Return the earliest record of each award that is not already in ``laureates_df``.

    Both sides are unioned into one aggregation, so key matching is null-safe, duplicates are removed
    before the shuffle and each payload is shuffled only once.
    """
    candidate = F.struct("modified_at", "file_path", "position", "payload").alias(
        "offer"
    )
    candidates_df = with_fields(records_df, "payload", AWARD_KEYS).select(
        *AWARD_KEYS, candidate
    )
    existing_df = laureates_df.select(*AWARD_KEYS).distinct()
    by_award = candidates_df.unionByName(existing_df, allowMissingColumns=True).groupBy(
        *AWARD_KEYS
    )
    earliest_df = by_award.agg(
        F.min("offer").alias("first"), F.max(F.isnull("offer")).alias("held")
    )
    return earliest_df.filter(~F.col("held")).select(*AWARD_KEYS, "first.*")


def content_digest() -> Column:
    """Return the SHA-256 digest of a file's content, so that comparing files shuffles only 32 bytes per file."""
    return F.unhex(F.sha2("content", 256)).alias("digest")


def with_copy_of(digests_df: DataFrame) -> DataFrame:
    """Add ``copy_of``: the path of the earliest file with the same ``digest``, or null for that file itself."""
    upload_order = F.struct("modified_at", "file_path")
    with_earliest_df = with_group_aggregate(
        digests_df, ["digest"], "first", F.min, upload_order, spread_by="file_path"
    )
    return with_earliest_df.withColumn(
        "copy_of", F.nullif("first.file_path", "file_path")
    ).drop("first")
