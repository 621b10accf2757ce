"""Parse records stored as JSON strings and extract their fields.

Parsing is the most expensive step of most jobs, so it runs once. It produces the ``record`` column, a
map from key to variant, from which all fields and the key list are extracted. The rare record that
exceeds Spark's depth or length limits goes to a Python fallback parser, and its map holds each value as text.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from awardlake.functions import json_text, unusual_json
from awardlake.functions.quoting import literal
from awardlake.functions.text import lower_case, normalize_name, normalize_name_column
from awardlake.operators.second_look import (
    FALLBACK_COLUMN,
    apply_fallback,
    split_with_fallback,
)

log = logging.getLogger(__name__)

RECORD_COLUMN = "record"

# Maps each output column that the jobs rely on to its source JSON key.
KNOWN_KEYS = {
    "year": "Year",
    "category": "Category",
    "full_name": "Full Name",
    "sex": "Sex",
    "birth_country": "Birth Country",
}


def with_pushdown_barrier(
    df: DataFrame, name: str, expression: Column | str
) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it.

    Catalyst inlines a regular column's expression into every filter it pushes down, which for JSON
    means parsing twice. Filters on a generator's output are not pushed down.
    """
    column = F.expr(expression) if isinstance(expression, str) else expression
    return df.select("*", F.explode(F.array(column)).alias(name))


def record_from_members_sql(members: str) -> str:
    """Return SQL that builds the ``record`` map from the members parsed by ``unusual_json``."""
    value = "coalesce(CAST(member.text AS VARIANT), parse_json('null'))"
    return (
        f"map_from_entries(transform({members}, member -> struct(member.key, {value})))"
    )


def parse_fast_path(df: DataFrame, json_col: str) -> DataFrame:
    """Add ``record`` and ``error_type`` using Spark's parser, for rows known not to need the fallback."""
    record = F.expr(json_text.single_value("parsed"))
    error_type = F.when(
        ~F.expr(json_text.is_single_value("parsed")), json_text.BAD_JSON
    ).when(record.isNull(), json_text.NOT_OBJECT)
    parsed_df = with_pushdown_barrier(
        df,
        "parsed",
        F.when(F.is_valid_utf8(json_col), F.expr(json_text.values(json_col))),
    )
    return parsed_df.withColumns(
        {RECORD_COLUMN: record, "error_type": error_type}
    ).drop("parsed")


def parse_fallback(
    df: DataFrame, json_col: str, with_labels: bool = False
) -> DataFrame:
    """Add ``record`` and ``error_type`` using the Python parser, keeping its raw result in ``FALLBACK_COLUMN``."""
    fallback_df = apply_fallback(
        df,
        json_col,
        partial(unusual_json.read_record, with_labels=with_labels),
        unusual_json.RECORD_TYPE,
    )
    return fallback_df.withColumns(
        {
            RECORD_COLUMN: F.expr(
                record_from_members_sql(f"{FALLBACK_COLUMN}.members")
            ),
            "error_type": F.col(FALLBACK_COLUMN).error_type,
        }
    )


def split_and_parse(
    df: DataFrame, json_col: str, with_labels: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Route each row to ``parse_fast_path`` or ``parse_fallback`` and return both results."""
    needs_fallback = F.expr(json_text.needs_fallback_parser(json_col)).eqNullSafe(True)
    return parse_fast_path(df.filter(~needs_fallback), json_col), parse_fallback(
        df.filter(needs_fallback), json_col, with_labels
    )


def with_record(df: DataFrame, json_col: str) -> DataFrame:
    """Add the ``record`` parsed from ``json_col``, or an ``error_type`` if it is not a valid record."""
    fast_path_df, fallback_df = split_and_parse(df, json_col)
    return fast_path_df.unionByName(fallback_df.drop(FALLBACK_COLUMN))


def filter_valid_records(df: DataFrame, json_col: str) -> DataFrame:
    """Keep the rows whose ``json_col`` is a strict JSON object, and add the parsed ``record``."""
    return (
        with_record(df, json_col).filter(F.isnotnull(RECORD_COLUMN)).drop("error_type")
    )


def with_error_type(
    df: DataFrame,
    json_col: str,
    prior_error_sql: str = "NULL",
    sized_by: str | None = None,
) -> DataFrame:
    """Add the ``error_type`` of ``json_col`` without extracting fields. A non-null ``prior_error_sql`` takes precedence."""
    is_oversized = json_text.is_oversized(json_col, sized_by)
    fast_path_df, oversized_df = split_with_fallback(
        df, is_oversized, json_col, unusual_json.record_error, "STRING"
    )
    validated_df = with_pushdown_barrier(
        fast_path_df,
        "error_type",
        f"coalesce({prior_error_sql}, {json_text.record_error(json_col)})",
    )
    return validated_df.unionByName(
        oversized_df.withColumn(
            "error_type", F.coalesce(F.expr(prior_error_sql), FALLBACK_COLUMN)
        ).drop(FALLBACK_COLUMN)
    )


def drop_json_keys(
    records_df: DataFrame, json_col: str, keys: Sequence[str]
) -> DataFrame:
    """Remove top-level ``keys`` from ``json_col``, which must be a valid record. Other values are kept verbatim."""
    drop_keys = partial(unusual_json.without_keys, keys=keys)
    fast_path_df, fallback_df = split_with_fallback(
        records_df,
        json_text.needs_fallback_parser(json_col),
        json_col,
        drop_keys,
        "STRING",
    )
    pruned_df = fast_path_df.withColumn(
        json_col, F.expr(json_text.rename_keys(json_col, dict.fromkeys(keys)))
    )
    return pruned_df.unionByName(
        fallback_df.withColumn(json_col, F.col(FALLBACK_COLUMN)).drop(FALLBACK_COLUMN)
    )


def key_count() -> Column:
    return F.array_size(F.map_keys(RECORD_COLUMN)).alias("key_count")


def unknown_keys() -> Column:
    """Return the record's keys that are not among the known keys."""
    return F.array_except(F.map_keys(RECORD_COLUMN), F.lit(list(KNOWN_KEYS.values())))


def _field(json_col: str, key_sql: str) -> Column:
    return F.expr(json_text.field_text(json_col, RECORD_COLUMN, key_sql))


def field(json_col: str, key: str) -> Column:
    """Extract the value of any top-level key by exact match, formatted as in ``with_fields``."""
    return _field(json_col, literal(key))


def with_fields(
    records_df: DataFrame, json_col: str, columns: Sequence[str] = tuple(KNOWN_KEYS)
) -> DataFrame:
    """Add known fields as string columns by exact key match. Strings are unquoted and other values kept verbatim."""
    return records_df.withColumns(
        {column: field(json_col, KNOWN_KEYS[column]) for column in columns}
    )


def with_normalized_fields(
    records_df: DataFrame, json_col: str, columns: Sequence[str] = tuple(KNOWN_KEYS)
) -> DataFrame:
    """Like ``with_fields``, but match any key whose normalized name equals the column name.

    If several keys match, the lexicographically smallest with a non-null value is used. Keys are
    normalized individually only when a substring check on the concatenated unknown keys finds the name.
    """

    def resolve_key(column: str) -> Column:
        matching_entries = F.map_filter(
            RECORD_COLUMN,
            lambda key, value: (normalize_name_column(key) == column)
            & ~F.is_variant_null(value),
        )
        may_have_alias = F.col("unknown_names").contains(column)
        return F.when(
            may_have_alias, F.array_min(F.map_keys(matching_entries))
        ).otherwise(KNOWN_KEYS[column])

    normalized_names = F.replace(
        lower_case(F.col("unknown_keys")), F.lit(" "), F.lit("_")
    )
    resolved_keys_df = (
        records_df.withColumn("unknown_keys", F.array_join(unknown_keys(), ","))
        .withColumn("unknown_names", normalized_names)
        .withColumns({column: resolve_key(column) for column in columns})
        .drop("unknown_keys", "unknown_names")
    )
    return resolved_keys_df.withColumns(
        {column: _field(json_col, column) for column in columns}
    )


def _fold_case(name: str) -> str:
    """Case-fold a name character by character, matching Spark's case-insensitive comparison."""
    return "".join(
        (char.upper() if len(char.upper()) == 1 else char).lower()[0] for char in name
    )


def column_names(
    keys: Sequence[str], reserved: Sequence[str], existing_names: Mapping[str, str] = {}
) -> dict[str, str]:
    """Map each key to a unique column name, extending ``existing_names`` without changing its entries.

    A key is used as is, unless it is very long or collides case-insensitively with a name already in use.
    """
    names, keys_to_rename = dict(existing_names), []
    used_names = set(map(_fold_case, [*reserved, *existing_names.values()]))
    for key in (key for key in keys if key not in existing_names):
        if len(key) > json_text.MAX_SAFE_KEY_LENGTH or _fold_case(key) in used_names:
            keys_to_rename.append(key)
        else:
            names[key] = key
            used_names.add(_fold_case(key))
    for key in keys_to_rename:
        candidates = (f"{key[:100]}_{suffix}" for suffix in count(2))
        names[key] = next(
            name for name in candidates if _fold_case(name) not in used_names
        )
        used_names.add(_fold_case(names[key]))
        log.warning("The key %.100r becomes the column %r", key, names[key])
    return names


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalized name.

    Producers spell keys inconsistently, so a crawled table can have both ``Birth Country`` and
    ``Birth_Country``. These are coalesced with the same precedence as in ``with_normalized_fields``.
    """
    columns_by_name: dict[str, list[StructField]] = {}
    for column in df.schema:
        columns_by_name.setdefault(normalize_name(column.name), []).append(column)
    positional_names = {
        name: f"column_{index}" for index, name in enumerate(df.columns)
    }

    def coalesce_columns(columns: list[StructField]) -> Column:
        values = [
            F.col(positional_names[name])
            for name in sorted(column.name for column in columns)
        ]
        if len({column.dataType for column in columns}) > 1:
            values = [value.cast("string") for value in values]
        return F.coalesce(*values)

    renamed_df = df.toDF(*positional_names.values())
    return renamed_df.select(
        *[
            coalesce_columns(columns).alias(name)
            for name, columns in columns_by_name.items()
        ]
    )
