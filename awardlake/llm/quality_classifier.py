"""A text quality classifier based on random-indexing word vectors (Sahlgren, 2005).

Every word has a sparse random index vector. Its context vector is the sum of the index vectors of
its left and right neighbours over the whole corpus, so words that occur in similar contexts get
similar vectors. Word shapes (case and punctuation) are embedded the same way, which lets the model
generalise to unseen words. Corpus frequencies determine which words and shapes get their own vector.

Each document's vectors are pooled and fed to a two-layer network. The output probability is
calibrated by temperature scaling on held-out rows.

A null or empty text pools to zeros and is scored like any other. Null labels are ignored; without
labels every score is 0.5. Each row is scored independently and without truncation. An added column
replaces any existing column of the same name. Scoring empty input produces an empty result, and
training on an empty corpus produces an uninformative model.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from awardlake.llm.batches import (
    TokenizedTexts,
    to_matrix,
    to_object_array,
    hash_strings,
    to_list_array,
    map_slices,
    sliced_udf,
    split_words,
)
from awardlake.llm.corpus import sample_training_data, sanitize_text
from awardlake.llm.learners import Network, fit_temperature, sigmoid
from awardlake.llm.shingles import lookup_indices
from awardlake.sources.scratch import materialize

RARE_FREQUENCY_THRESHOLD = 2e-6
DIMENSIONS = 32
# Number of nonzero (+1 or -1) entries in an index vector.
_NONZEROS = 2
_POOLING_BLOCK_SIZE = 4096
_VALIDATION_FOLDS = 5


def _keys(tokens: pa.Array) -> np.ndarray:
    """Return a (2, tokens) array with word hashes in the first row and word shape hashes in the second."""
    word_hashes = hash_strings(pc.utf8_lower(pc.utf8_trim(tokens, ".,;:")))
    shape_patterns = pc.replace_substring_regex(
        tokens, r"[\pL\pN]+", "a"
    ).dictionary_encode()
    case_flags = to_object_array(pc.utf8_is_upper(tokens)) + np.uint64(
        2
    ) * to_object_array(pc.utf8_is_lower(tokens))
    shape_hashes = (
        hash_strings(shape_patterns.dictionary)[shape_patterns.indices.to_numpy()]
        + case_flags
    )
    return np.stack([word_hashes, shape_hashes]).view(np.int64) & np.iinfo(np.int64).max


@dataclass(frozen=True)
class Vocabulary:
    """Maps keys to embedding rows: one for each of the sorted ``keys``, then ``shared`` hash buckets for the rest."""

    keys: np.ndarray
    shared: int

    def __len__(self) -> int:
        return len(self.keys) + self.shared

    def rows(self, keys: np.ndarray) -> np.ndarray:
        rows = lookup_indices(self.keys, keys)
        return np.where(rows < len(self.keys), rows, rows + keys % self.shared)


@dataclass(frozen=True)
class EmbeddingTableLayout:
    """Row layout of the embedding table: word rows followed by word shape rows."""

    words: Vocabulary
    shapes: Vocabulary

    def __len__(self) -> int:
        return len(self.words) + len(self.shapes)

    def rows(self, words: TokenizedTexts) -> np.ndarray:
        """Return the word and shape row indices of each token."""
        word_keys, shape_keys = _keys(words.vocabulary)
        rows = np.column_stack(
            [self.words.rows(word_keys), len(self.words) + self.shapes.rows(shape_keys)]
        )
        return rows.take(words.codes, axis=0)


def fit_layout(texts: DataFrame, rare_share: float) -> EmbeddingTableLayout:
    """Size the embedding table from the exact counts of all words and shapes.

    Keys with a relative frequency of at least ``rare_share`` get their own row. Rarer keys are hashed
    into shared buckets that reach that frequency on average. Each vocabulary therefore has at most
    ``1 / rare_share + 1`` rows, regardless of corpus size.
    """

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch["text"])
            token_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            for kind, keys in enumerate(_keys(words.vocabulary)[:, token_counts > 0]):
                keys, inverse = np.unique(keys, return_inverse=True)
                counts = np.bincount(inverse, token_counts[token_counts > 0]).astype(
                    np.int64
                )
                yield pa.record_batch(
                    {
                        "kind": np.full(len(keys), kind, np.int8),
                        "key": keys,
                        "uses": counts,
                    }
                )

    key_counts = map_slices(
        texts, count_keys, "kind byte, key long, uses long"
    ).groupBy("kind", "key")
    key_counts = materialize(key_counts.agg(F.sum("uses").alias("uses")), "word-counts")
    total_tokens = key_counts.filter("kind = 0").agg(F.sum("uses")).first()[0] or 0
    min_count = max(rare_share * total_tokens, 1)
    frequent = key_counts.filter(F.col("uses") >= min_count).toArrow().sort_by("key")

    def build_vocabulary(kind: int) -> Vocabulary:
        entries = frequent.filter(pc.equal(frequent["kind"], kind))
        return Vocabulary(
            entries["key"].to_numpy(),
            int((total_tokens - entries["uses"].to_numpy().sum()) / min_count) + 1,
        )

    return EmbeddingTableLayout(build_vocabulary(0), build_vocabulary(1))


class RandomIndex:
    """Sparse random index vectors for each row of the embedding table."""

    def __init__(self, layout: EmbeddingTableLayout, seed: int = 0):
        self.layout = layout
        rng = np.random.RandomState(seed)
        # Use separate vectors for left and right context to preserve word order.
        self.places = rng.randint(
            DIMENSIONS, size=(2, _NONZEROS, len(layout)), dtype=np.int32
        )
        self.signs = rng.choice(np.array([-1, 1], np.int8), size=self.places.shape)

    def add_contexts(self, sums: np.ndarray, texts: pa.Array) -> None:
        words = split_words(texts)
        rows = self.layout.rows(words)
        same_document = words.owners[1:] == words.owners[:-1]
        left = rows[:-1][same_document].ravel()
        right = rows[1:][same_document].ravel()
        for side, (word, neighbour) in enumerate([(right, left), (left, right)]):
            for positions, signs in zip(self.places[side], self.signs[side]):
                np.add.at(
                    sums.reshape(-1),
                    word * DIMENSIONS + positions[neighbour],
                    signs[neighbour].astype(sums.dtype),
                )


@dataclass(frozen=True)
class WordVectors:
    layout: EmbeddingTableLayout
    table: np.ndarray

    WIDTH = 4 * DIMENSIONS + 3

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool each text's vectors into mean, standard deviation, adjacent-token similarity and log length."""
        words = split_words(texts)
        rows = self.layout.rows(words)
        pooled = np.zeros((len(texts), self.WIDTH), np.float32)
        for features, (text_start, text_end) in zip(
            pooled, pairwise(words.bounds.tolist())
        ):
            moments = np.zeros((3, 2 * DIMENSIONS))
            for block_start in range(text_start, text_end, _POOLING_BLOCK_SIZE):
                block_end = min(block_start + _POOLING_BLOCK_SIZE, text_end)
                vectors = self.table.take(
                    rows[block_start : min(block_end + 1, text_end)], axis=0
                ).reshape(-1, 2 * DIMENSIONS)
                block = vectors[: block_end - block_start]
                moments += (
                    block.sum(0),
                    np.einsum("ij,ij->j", block, block),
                    np.einsum("ij,ij->j", vectors[1:], vectors[:-1]),
                )
            mean, mean_square, adjacent_product = moments / max(
                text_end - text_start, 1
            )
            std = np.sqrt(np.maximum(mean_square - mean**2, 0))
            features[:] = np.concatenate(
                [
                    mean,
                    std,
                    adjacent_product.reshape(2, -1).sum(1),
                    [np.log1p(text_end - text_start)],
                ]
            )
        return pooled


def train_word_vectors(
    documents: DataFrame,
    text: str = "text",
    seed: int = 0,
    rare_share: float = RARE_FREQUENCY_THRESHOLD,
) -> WordVectors:
    """Train unit-length context vectors on all documents. Each task pre-aggregates before the shuffle."""
    texts_df = documents.select(sanitize_text(text).alias("text"))
    layout = fit_layout(texts_df, rare_share)
    broadcast_index = documents.sparkSession.sparkContext.broadcast(
        RandomIndex(layout, seed)
    )
    dimension_columns = [f"d{dimension}" for dimension in range(DIMENSIONS)]

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(broadcast_index.value.layout), DIMENSIONS), np.int64)
        for batch in batches:
            broadcast_index.value.add_contexts(sums, batch["text"])
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *sums[nonzero_rows].T], ["row", *dimension_columns]
        )

    partial_sums_df = map_slices(
        texts_df,
        sum_contexts,
        ", ".join(f"{name} long" for name in ["row", *dimension_columns]),
    )
    context_sums = (
        partial_sums_df.groupBy("row")
        .agg(F.array(*map(F.sum, dimension_columns)).alias("context"))
        .toArrow()
    )
    table = np.zeros((len(layout), DIMENSIONS))
    table[context_sums["row"].to_numpy()] = to_matrix(
        context_sums["context"], DIMENSIONS
    )
    # Apply a signed square root so that the most frequent neighbours do not dominate.
    table = np.sign(table) * np.sqrt(np.abs(table))
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)
    return WordVectors(layout, table.astype(np.float32))


@dataclass(frozen=True)
class QualityModel:
    vectors: WordVectors
    network: Network
    temperature: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.network.logits(self.vectors.pool(texts)) / self.temperature)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 20_000,
    rare_share: float = RARE_FREQUENCY_THRESHOLD,
) -> QualityModel:
    """Train word vectors on all documents and the network on at most ``max_rows`` labelled documents."""
    vectors = train_word_vectors(documents, rare_share=rare_share)
    broadcast_vectors = documents.sparkSession.sparkContext.broadcast(vectors)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["key", "label"]).append_column(
                "pooled", to_list_array(broadcast_vectors.value.pool(batch["text"]))
            )

    sample_df = sample_training_data(documents, labels, label, max_rows)
    table = (
        map_slices(
            sample_df, extract_features, "key long, label int, pooled array<float>"
        )
        .toArrow()
        .sort_by("key")
    )
    features = to_matrix(table["pooled"], WordVectors.WIDTH)
    targets = table["label"].to_numpy()
    is_holdout = table["key"].to_numpy() % _VALIDATION_FOLDS == 0
    network = Network.fit(features[~is_holdout], targets[~is_holdout])
    return QualityModel(
        vectors,
        network,
        fit_temperature(network.logits(features[is_holdout]), targets[is_holdout]),
    )


def with_quality_score(
    documents: DataFrame,
    model: QualityModel,
    output_column: str = "quality",
    text: str = "text",
) -> DataFrame:
    """Add ``output_column`` with the predicted probability that each text is high quality."""
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    score_udf = sliced_udf(
        documents.sparkSession,
        lambda texts: pa.array(broadcast_model.value.scores(texts)),
        "double",
    )
    return documents.withColumn(output_column, score_udf(sanitize_text(text)))
