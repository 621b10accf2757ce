"""Helpers for reading text corpus tables and sampling labelled training data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlake.functions.quoting import identifier
from awardlake.sources.tables import table_path


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``pages``, ``embeddings`` or ``benchmark``."""
    return spark.read.parquet(table_path(data_dir, name))


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct to avoid name collisions with temporary columns."""
    return F.struct(*map(identifier, df.columns))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``; false for null."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def get_valid_labels(labels: DataFrame, label: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``.

    Nulls and labels other than 0 or 1 are dropped. Conflicting labels resolve to 1.
    """
    labels_df = labels.select("doc_id", F.col(label).cast("int").alias("label"))
    valid_df = labels_df.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    return valid_df.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_training_data(
    documents: DataFrame, labels: DataFrame, label: str, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_rows`` labelled documents, sampled by id hash.

    Texts are deduplicated so that a frequently repeated text is not overweighted and cannot leak
    across a train/validation split. Such splits use ``key``, a hash of the text.
    """
    matched_df = get_valid_labels(labels, label).join(
        documents.select("doc_id"), "doc_id", "semi"
    )
    sampled_df = matched_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts_df = documents.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled_df), "doc_id"
    )
    deduplicated_df = texts_df.groupBy("text").agg(F.max("label").alias("label"))
    return deduplicated_df.withColumn("key", F.xxhash64("text"))
