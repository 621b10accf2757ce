"""Queries that run each operator with its production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlake.llm import (
    exact_dedup,
    hard_negatives,
    lexical_search,
    near_dedup,
    neighbours,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    toxicity,
    url_filters,
    warc,
)
from awardlake.llm.bpe import BytePairCodec
from awardlake.llm.corpus import in_fold, read_corpus
from awardlake.llm.tokens import ID_DTYPE, get_tokenizer_path
from awardlake.llm.url_filters import ALLOW, BLOCK
from awardlake.sources import scratch

# Scores at or above this threshold predict label 1.
DECISION_THRESHOLD = 0.3
# (number of folds, index of the fold held out from training)
QUALITY_HOLDOUT = 5, 0
TOXICITY_HOLDOUT = 4, 2

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Rows whose id is a multiple of these serve as triplet anchors and nearest-neighbour queries, respectively.
ANCHOR_INTERVAL = 50
QUERY_INTERVAL = 20


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "documents")


def read_training_labels(
    spark: SparkSession, data_dir: str, holdout: tuple[int, int]
) -> DataFrame:
    return read_corpus(spark, data_dir, "labels").filter(~in_fold(*holdout))


def _select_predictions(scored: DataFrame, holdout: tuple[int, int]) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        in_fold(*holdout).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, whether it is retained, and its link counts."""
    return near_dedup.cluster_near_duplicates(
        _read_documents(spark, data_dir)
    ).with_link_counts()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, from a model trained without ``held_out`` labels."""
    documents = _read_documents(spark, data_dir)
    model = quality_classifier.train_quality_model(
        documents, read_training_labels(spark, data_dir, QUALITY_HOLDOUT)
    )
    return _select_predictions(
        quality_classifier.with_quality_score(documents, model, "score"),
        QUALITY_HOLDOUT,
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the unobfuscated ones."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(pii_type: str) -> Column:
        return (
            F.size(F.filter(plain_spans, lambda span: span.kind == pii_type))
            .cast("long")
            .alias(f"n_{pii_type}")
        )

    plain_spans = F.filter("personal_data", lambda span: ~span.disguised)
    return pii.with_pii_spans(_read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, pii.PII_TYPES),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(F.col("personal_data")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by ``URL_RULES``, falling back to its host's trust and distrust scores."""
    return url_filters.classify_urls(
        read_corpus(spark, data_dir, "pages"),
        url_filters.create_rules_table(spark, URL_RULES),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the id of the canonical document with the same text."""
    return exact_dedup.find_exact_duplicates(_read_documents(spark, data_dir))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and its verdict under the cutoffs selected for its language."""
    results = quality_rules.apply_quality_rules(
        _read_documents(spark, data_dir), read_corpus(spark, data_dir, "labels")
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, from a model trained without ``held_out`` labels."""
    documents = _read_documents(spark, data_dir)
    model = toxicity.train_toxicity_model(
        documents, read_training_labels(spark, data_dir, TOXICITY_HOLDOUT)
    )
    return _select_predictions(
        toxicity.with_toxicity_score(documents, model, "score"), TOXICITY_HOLDOUT
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read the records back."""
    path = scratch.new_scratch_path(spark, "warc")
    warc.write_archives(read_corpus(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path).select(
        "page_id",
        F.coalesce(F.octet_length("payload"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def tokenized_pieces(documents: DataFrame) -> DataFrame:
    """Split documents into tokenized pieces for packing and add a checksum of each piece's ``ids``."""
    pieces = packing.split_into_pieces(
        documents, get_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 1,024-token sequences."""
    return packing.assign_pieces_to_sequences(
        tokenized_pieces(_read_documents(spark, data_dir)).drop("ids")
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    codec = BytePairCodec(spark, get_tokenizer_path(MULTILINGUAL_RANKS))
    return codec.with_round_trip(_read_documents(spark, data_dir)).select(
        "doc_id",
        (F.octet_length("round_trip.ids") / ID_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        F.sha2("round_trip.ids", 256).alias("ids_sha256"),
        F.sha2("round_trip.decoded", 256).alias("decoded_sha256"),
    )


def training_triplets(embeddings: DataFrame) -> DataFrame:
    """Mine up to three hard negatives for each of an anchor's top five positives."""
    return hard_negatives.mine_hard_negatives(
        embeddings, F.col("vec_id") % ANCHOR_INTERVAL == 0
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours found by inner product for each query embedding, excluding itself."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % QUERY_INTERVAL == 0)
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten matching documents for each benchmark item."""
    index = lexical_search.build_index(_read_documents(spark, data_dir))
    return index.search(read_corpus(spark, data_dir, "benchmark"))
