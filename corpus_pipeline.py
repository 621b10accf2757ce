"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous one and is materialized as Parquet before the next
starts. Every stage but the last preserves its input columns, including extra ones. Null and empty
texts are treated as the same text and deduplicated to one row, as are repeated rows. Every stage
accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlake.llm import exact_dedup, near_dedup, packing, pii, queries, toxicity
from awardlake.llm.corpus import read_corpus
from awardlake.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the ``labels`` table in ``sf_dir``."""
    model = toxicity.train_toxicity_model(
        docs, queries.read_training_labels(spark, sf_dir, queries.TOXICITY_HOLDOUT)
    )
    return toxicity.drop_toxic(docs, model, queries.DECISION_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, keeping the row with the highest ``doc_id``."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each cluster of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute ``n_chars``."""
    masked_df = pii.mask_pii(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return masked_df.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and its position in a sequence."""
    return packing.assign_pieces_to_sequences(queries.tokenized_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
