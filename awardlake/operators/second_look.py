"""Python fallback for the few rows that Spark's built-in functions cannot handle.

Fast-path rows never wait for a Python worker or get serialized for one. Fallback rows are shuffled
first, and Spark starts no worker for an empty shuffle partition. With no fallback rows, the only
overhead is one extra scan with a cheap filter, and ``iter_with_fallback`` avoids that too.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

FALLBACK_COLUMN = "second_look"


def apply_fallback(
    df: DataFrame, input_expr: str, func: Callable, sql_type: str
) -> DataFrame:
    """Add ``func(input_expr)``, evaluated in Python, as ``FALLBACK_COLUMN``. Intended for a ``df`` that is usually empty."""
    result_type = StructType.fromDDL(f"{FALLBACK_COLUMN} {sql_type}")[
        FALLBACK_COLUMN
    ].dataType
    arrow_type = to_arrow_type(result_type)
    column_index = len(df.columns)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = pa.array(
                [func(value.as_py()) for value in batch[FALLBACK_COLUMN]], arrow_type
            )
            yield batch.set_column(column_index, FALLBACK_COLUMN, results)

    by_partition = df.withColumn(FALLBACK_COLUMN, F.expr(input_expr)).groupBy(
        F.spark_partition_id()
    )
    return by_partition.applyInArrow(
        process_batches,
        StructType([*df.schema, StructField(FALLBACK_COLUMN, result_type)]),
    )


def iter_with_fallback(
    df: DataFrame,
    condition: str,
    fast_path_func: Callable[[DataFrame], DataFrame],
    fallback_func: Callable[[DataFrame], DataFrame],
) -> Iterator[DataFrame]:
    """Yield ``fast_path_func`` of the rows where ``condition`` is not true, then ``fallback_func`` of any others.

    The caller must fully write the first DataFrame before requesting the next, as that write counts the fallback rows.
    """
    flagged_df = df.withColumn(FALLBACK_COLUMN, F.expr(condition).eqNullSafe(True))
    observed_df = flagged_df.observe(
        observation := Observation(), F.count_if(FALLBACK_COLUMN).alias("aside")
    )
    yield fast_path_func(
        observed_df.where(~F.col(FALLBACK_COLUMN)).drop(FALLBACK_COLUMN)
    )
    # If the first DataFrame is empty, Spark may optimize away the observed metric along with the rest of the plan.
    if observation._jo.getRow().length() == 0 or observation.get["aside"]:
        yield fallback_func(flagged_df.where(FALLBACK_COLUMN).drop(FALLBACK_COLUMN))


def split_with_fallback(
    df: DataFrame, condition: str, input_expr: str, func: Callable, sql_type: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows where ``condition`` is not true, and the remaining rows passed through ``apply_fallback``."""
    needs_fallback = F.expr(condition).eqNullSafe(True)
    return df.where(~needs_fallback), apply_fallback(
        df.where(needs_fallback), input_expr, func, sql_type
    )
