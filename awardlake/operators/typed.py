"""Parse records into typed columns, given a ``schema`` from ``discovery`` and a key-to-column name mapping."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from awardlake.functions import json_text, unusual_json
from awardlake.functions.quoting import literal
from awardlake.operators.discovery import VERBATIM
from awardlake.operators.records import RECORD_COLUMN, with_pushdown_barrier
from awardlake.operators.second_look import (
    FALLBACK_COLUMN,
    iter_with_fallback,
    apply_fallback,
    split_with_fallback,
)

# Lift the limits of Spark's JSON reader, and let it treat ``_corrupt_record`` as a regular key.
READER_OPTIONS = {
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
    "columnNameOfCorruptRecord": "awardlake corrupt record",
}


def column_types(
    schema: Mapping[str, str], column_mapping: Mapping[str, str]
) -> StructType:
    data_types = {
        sql_type: DataType.fromDDL("string" if sql_type == VERBATIM else sql_type)
        for sql_type in set(schema.values())
    }
    return StructType(
        [
            StructField(column_mapping[key], data_types[sql_type])
            for key, sql_type in schema.items()
        ]
    )


def _make_record_conformer(
    keys: Sequence[str], target_schema: StructType
) -> Callable[[str], str | None]:
    columns = {
        key: (field.name, field.dataType) for key, field in zip(keys, target_schema)
    }
    return partial(unusual_json.fitted_record, columns=columns)


def _split_and_conform(
    lines_df: DataFrame, keys: Sequence[str], target_schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Split into UTF-8 lines for the native parser and fallback records with conformed JSON in ``FALLBACK_COLUMN``."""
    native_df, fallback_df = split_with_fallback(
        lines_df,
        json_text.needs_fallback_parser("line"),
        "line",
        _make_record_conformer(keys, target_schema),
        "STRING",
    )
    return native_df.filter(F.is_valid_utf8("line")), fallback_df.filter(
        F.isnotnull(FALLBACK_COLUMN)
    )


def iter_conformed_lines(
    lines_df: DataFrame, schema: Mapping[str, str], column_mapping: Mapping[str, str]
) -> Iterator[DataFrame]:
    """Yield the valid records, rewritten so that Spark's JSON reader finds each value under its column name.

    Write each DataFrame before requesting the next; see ``iter_with_fallback``.
    """
    rename_keys_sql = json_text.rename_keys(
        "line",
        {key: column_mapping[key] for key in schema if column_mapping[key] != key},
    )

    def conform_natively(df: DataFrame) -> DataFrame:
        valid_df = df.filter(F.is_valid_utf8("line")).filter(
            f"{json_text.record_error('line')} IS NULL"
        )
        return valid_df.withColumn("line", F.expr(rename_keys_sql))

    def conform_with_fallback(df: DataFrame) -> DataFrame:
        conformed_df = apply_fallback(
            df,
            "line",
            _make_record_conformer(list(schema), column_types(schema, column_mapping)),
            "STRING",
        )
        return (
            conformed_df.filter(F.isnotnull(FALLBACK_COLUMN))
            .withColumn("line", F.col(FALLBACK_COLUMN))
            .drop(FALLBACK_COLUMN)
        )

    return iter_with_fallback(
        lines_df,
        json_text.needs_fallback_parser("line"),
        conform_natively,
        conform_with_fallback,
    )


def parse_typed_records(
    lines_df: DataFrame,
    schema: Mapping[str, str],
    column_mapping: Mapping[str, str],
    passthrough_columns: Sequence[str],
) -> DataFrame:
    """Parse each valid record into one typed column per key, keeping ``passthrough_columns``."""

    def build_column_sql(key: str, sql_type: str) -> str:
        if sql_type == VERBATIM:
            return json_text.field_text("line", RECORD_COLUMN, literal(key))
        return f"try_cast({RECORD_COLUMN}[{literal(key)}] AS {sql_type})"

    target_schema = column_types(schema, column_mapping)
    native_df, fallback_df = _split_and_conform(lines_df, list(schema), target_schema)
    parsed_df = with_pushdown_barrier(native_df, "parsed", json_text.values("line"))
    records_df = parsed_df.withColumn(
        RECORD_COLUMN, F.expr(json_text.single_value("parsed"))
    ).filter(F.isnotnull(RECORD_COLUMN))
    conformed_df = with_pushdown_barrier(
        fallback_df,
        "fitted",
        F.from_json(FALLBACK_COLUMN, target_schema, READER_OPTIONS),
    )
    combined_df = records_df.selectExpr(
        *passthrough_columns, *map(build_column_sql, schema, schema.values())
    ).union(conformed_df.select(*passthrough_columns, "fitted.*"))
    return combined_df.toDF(*passthrough_columns, *target_schema.names)
