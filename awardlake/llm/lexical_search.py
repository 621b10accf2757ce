"""Ranked lexical search with integer BM25 scores over an inverted index stratified by document length.

Document length affects the score only through the length normaliser ``m``, so documents with equal
``m`` form a *stratum*. Each term's postings are grouped by stratum, then by descending term frequency.
All documents in a group have the same impact, so it is computed once per group, and the first group
gives an upper bound on the term's contribution in that stratum. A search scans strata in descending
order of their summed bounds and stops once none can reach the current k-th score. Results are exact.

Spark partitions the documents into shards of adjacent strata, splitting a large stratum across
shards. Each query item first probes the shard with the highest upper bound, and the k-th score from
that shard is used to prune the others.

A term is a run of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. Texts are
never truncated. Rows with a null or empty text, or a null id, are skipped. Duplicate rows count as
separate documents in both the statistics and the ranking. Items that share an id are searched with
the union of their terms. Ties are broken by the smaller id. Other columns are ignored, and the result
is empty if either input is empty.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from awardlake.llm import shards
from awardlake.llm.batches import to_binary_array, get_binary_buffers, sliced_udf
from awardlake.llm.corpus import sanitize_text
from awardlake.operators.groups import with_prefix_sums
from awardlake.sources.scratch import materialize_lookup_table, materialize

# Bytes of text that a task indexes at a time. A single longer document can exceed this.
SHARD_BYTES = 8 << 20
_MIN_SHARD_BYTES = 256 << 10
_ROW_OVERHEAD_BYTES = 32

_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_IS_TERM_BYTE = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# Sentinel term under which each shard lists its document ids. Postings store indices into that list.
_DIRECTORY_TERM = ""
_POSTINGS_SCHEMA = (
    "shard long, term string, df long, top_impact long, "
    "normalisers array<long>, frequencies array<int>, sizes array<int>, documents array<long>"
)
_RESULT_SCHEMA = "item_id long, id long, score long"


@dataclass(frozen=True)
class BM25Params:
    """Integer BM25 parameters: ``k1`` in tenths and ``b`` in percent."""

    k1_tenths: int = 8
    b_percent: int = 90

    def normaliser(self, documents: int, terms: int) -> Column:
        """Return the normaliser ``m`` for the ``length`` column, given the corpus document and term counts."""
        scaled_length_sql = f"CAST(length AS DECIMAL(18)) * {self.b_percent * documents} DIV {max(terms, 1)}"
        return 100 - self.b_percent + F.expr(scaled_length_sql)

    def impacts(self, frequencies: np.ndarray, normalisers: np.ndarray) -> np.ndarray:
        frequencies = frequencies.astype(np.int64)
        return (
            1_000_000_000
            * frequencies
            // (1000 * frequencies + self.k1_tenths * normalisers)
        )


def _count_terms(texts: pa.Array) -> pa.Array:
    """Count the terms in each text. Every text must end with a separator."""
    data, offsets = get_binary_buffers(texts)
    term_mask = _IS_TERM_BYTE[data]
    return pa.array(
        np.diff(
            np.searchsorted(np.flatnonzero(term_mask[:-1] > term_mask[1:]), offsets)
        )
    )


def _split_terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all terms and the index of each term's source text. Every text must end with a separator."""
    data, offsets = get_binary_buffers(texts)
    term_mask = _IS_TERM_BYTE[data]
    boundaries = np.flatnonzero(np.diff(term_mask, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    terms = to_binary_array(
        _LOWERCASE_TABLE[data[term_mask]], np.append(0, np.cumsum(ends - starts))
    )
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    return terms.dictionary_encode(), text_indices


def _is_group_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row. Columns must be non-negative."""
    return np.logical_or.reduce(
        [np.diff(column, prepend=-1) != 0 for column in columns]
    )


def _index_shard(rows: pa.Table, scoring: BM25Params) -> pa.Table:
    terms, text_indices = _split_terms(rows["text"].combine_chunks())
    pairs, frequencies = np.unique(
        terms.indices.to_numpy() * np.int64(len(rows)) + text_indices,
        return_counts=True,
    )
    term_ids, doc_indices = np.divmod(pairs, len(rows))
    normalisers = rows["normaliser"].to_numpy()[doc_indices]
    order = np.lexsort((-frequencies, normalisers, term_ids))
    frequencies = frequencies[order]
    normalisers = normalisers[order]

    starts = np.flatnonzero(_is_group_start(term_ids, normalisers, frequencies))
    posting_offsets = np.searchsorted(term_ids, np.arange(len(terms.dictionary) + 1))
    group_offsets = np.searchsorted(starts, posting_offsets)
    top_impacts = np.maximum.reduceat(
        scoring.impacts(frequencies[starts], normalisers[starts]), group_offsets[:-1]
    )

    def split_by_term(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.append(offsets, len(values)).astype(np.int32), values
        )

    return pa.table(
        {
            "shard": np.full(len(posting_offsets), rows["shard"][0].as_py()),
            "term": pa.concat_arrays(
                [terms.dictionary.cast(pa.string()), pa.array([_DIRECTORY_TERM])]
            ),
            "df": np.append(np.diff(posting_offsets), 0),
            "top_impact": np.append(top_impacts, 0),
            "normalisers": split_by_term(normalisers[starts], group_offsets),
            "frequencies": split_by_term(
                frequencies[starts].astype(np.int32), group_offsets
            ),
            "sizes": split_by_term(
                np.diff(starts, append=len(order)).astype(np.int32), group_offsets
            ),
            "documents": split_by_term(
                np.append(doc_indices[order], rows["id"].to_numpy()), posting_offsets
            ),
        }
    )


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


class StratifiedShard:
    """One shard's postings for a subset of terms, stored as flat arrays with one element per group."""

    def __init__(self, postings: pa.RecordBatch, scoring: BM25Params, k: int):
        is_directory = pc.equal(postings["term"], _DIRECTORY_TERM)
        self.ids = postings["documents"].filter(is_directory).flatten().to_numpy()
        self.k = k
        postings = postings.filter(pc.invert(is_directory))
        normalisers, frequencies, self.sizes, self.documents = (
            postings[name].flatten().to_numpy()
            for name in ("normalisers", "frequencies", "sizes", "documents")
        )
        self.terms = postings["term"]
        self.group_counts = postings["sizes"].value_lengths().to_numpy()
        self.first_groups = np.cumsum(self.group_counts) - self.group_counts
        self.first_postings = np.cumsum(self.sizes) - self.sizes
        self.impacts = scoring.impacts(frequencies, normalisers)
        unique_normalisers, self.strata = np.unique(normalisers, return_inverse=True)
        self.leads = _is_group_start(
            np.repeat(np.arange(len(postings)), self.group_counts), self.strata
        )
        self.stratum_count = len(unique_normalisers)
        self.visited_strata = 0

    def __call__(self, items: pa.RecordBatch) -> pa.RecordBatch:
        query_terms = items["terms"].flatten()
        offsets = np.cumsum(items["terms"].value_lengths().to_numpy())[:-1]
        term_indices = np.split(
            pc.index_in(query_terms.field("term"), self.terms).to_numpy(), offsets
        )
        weights = np.split(query_terms.field("weight").to_numpy(), offsets)
        ids, scores = zip(
            *map(self._best, term_indices, weights, items["floor"].to_numpy())
        )
        item_ids = np.repeat(items["item_id"].to_numpy(), list(map(len, ids)))
        return pa.record_batch(
            [item_ids, np.concatenate(ids), np.concatenate(scores)],
            ["item_id", "id", "score"],
        )

    def _best(
        self, terms: np.ndarray, weights: np.ndarray, floor: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top-k documents that score at least ``floor``."""
        groups = _concat_ranges(self.first_groups[terms], self.group_counts[terms])
        group_scores = (
            np.repeat(weights, self.group_counts[terms]) * self.impacts[groups]
        )
        strata = self.strata[groups]
        is_first_group = self.leads[groups]
        upper_bounds = np.zeros(self.stratum_count, np.int64)
        scores = np.zeros(len(self.ids), np.int64)
        np.add.at(upper_bounds, strata[is_first_group], group_scores[is_first_group])

        # Grow the batch size geometrically so that many small strata need only a few passes.
        pending, batch_size = np.argsort(-upper_bounds), 1
        while len(pending := pending[upper_bounds[pending] >= floor]):
            batch_strata = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            self.visited_strata += len(batch_strata)
            in_batch = np.isin(strata, batch_strata)
            sizes = self.sizes[groups[in_batch]]
            doc_indices = self.documents[
                _concat_ranges(self.first_postings[groups[in_batch]], sizes)
            ]
            np.add.at(scores, doc_indices, np.repeat(group_scores[in_batch], sizes))
            if len(candidates := scores[scores >= floor]) >= self.k:
                floor = np.partition(candidates, -self.k)[-self.k]

        candidates = np.flatnonzero(scores >= floor)
        top_k = candidates[
            np.lexsort((self.ids[candidates], -scores[candidates]))[: self.k]
        ]
        return self.ids[top_k], scores[top_k]


@dataclass(frozen=True)
class LexicalIndex:
    """A materialized inverted index. ``document_count`` counts the documents with at least one term."""

    postings: DataFrame
    document_count: int
    scoring: BM25Params

    def search(
        self,
        items: DataFrame,
        k: int = 10,
        id_column: str = "item_id",
        text: str = "text",
    ) -> DataFrame:
        """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` for each item's top ``k`` hits scoring above 0."""
        lowercased = F.translate(
            sanitize_text(text), string.ascii_uppercase, string.ascii_lowercase
        )
        term = F.explode(
            F.regexp_extract_all(lowercased, F.lit(_TERM_PATTERN), 0)
        ).alias("term")
        query_terms = (
            items.select(F.col(id_column).cast("long").alias("item_id"), term)
            .dropna()
            .distinct()
        )
        terms = (
            query_terms.select("term")
            .union(items.sparkSession.range(1).select(F.lit(_DIRECTORY_TERM)))
            .distinct()
        )
        postings = materialize(
            self.postings.join(
                materialize_lookup_table(terms, "terms"), "term", "semi"
            ),
            "postings",
        )
        all_probes = materialize(self._visits(postings, query_terms), "visits")

        def probe_shards(probes: DataFrame) -> DataFrame:
            probes = probes.select("shard", "item_id", "terms", "floor")
            return shards.search_shards(
                postings,
                probes,
                partial(StratifiedShard, scoring=self.scoring, k=k),
                _RESULT_SCHEMA,
            )

        best_shard = F.max_by(
            F.struct("shard", "terms"), F.struct("bound", "shard")
        ).alias("best")
        first_probes = (
            all_probes.groupBy("item_id")
            .agg(best_shard)
            .select("item_id", "best.*", F.lit(1).alias("floor"))
        )
        first_hits = materialize(probe_shards(first_probes), "early-hits")
        min_scores = first_hits.groupBy("item_id").agg(
            F.when(F.count("*") == k, F.min("score")).alias("floor")
        )
        probed = first_probes.select("item_id", F.col("shard").alias("visited")).join(
            min_scores, "item_id", "left"
        )
        candidate_probes = all_probes.join(
            materialize_lookup_table(probed.fillna(1, "floor"), "floors"), "item_id"
        )
        hits = first_hits.union(
            probe_shards(candidate_probes.filter("shard <> visited AND bound >= floor"))
        )
        rank = F.row_number().over(
            Window.partitionBy("item_id").orderBy(F.desc("score"), "id")
        )
        ranked = hits.select(
            "item_id", rank.alias("rank"), F.col("id").alias("doc_id"), "score"
        )
        return ranked.filter(F.col("rank") <= k)

    def _visits(self, postings: DataFrame, query_terms: DataFrame) -> DataFrame:
        """Return one probe per item and shard, with its matching weighted ``terms`` and upper ``bound`` on scores."""
        idf_ratio = F.lit(2.0 * self.document_count + 2) / (2 * F.sum("df") + 1)
        weights = postings.groupBy("term").agg(
            F.floor(1000 * F.ln(idf_ratio)).alias("weight")
        )
        weighted_terms = materialize_lookup_table(
            query_terms.join(weights.filter("weight > 0"), "term"), "weighted-terms"
        )
        return (
            postings.join(weighted_terms, "term")
            .groupBy("item_id", "shard")
            .agg(
                F.sum(F.col("weight") * F.col("top_impact")).alias("bound"),
                F.collect_list(F.struct("term", "weight")).alias("terms"),
            )
        )


def build_index(
    documents: DataFrame,
    scoring: BM25Params = BM25Params(),
    id_column: str = "doc_id",
    text: str = "text",
) -> LexicalIndex:
    """Build a reusable inverted index over all terms in ``documents``."""
    spark = documents.sparkSession
    padded_text = F.concat(sanitize_text(text), F.lit(" ")).alias("text")
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"), padded_text
    ).filter(F.isnotnull("id"))
    with_length = texts.withColumn(
        "length", sliced_udf(spark, _count_terms, "long")(F.col("text"))
    ).filter("length > 0")
    size_bytes = F.sum(F.octet_length("text") + _ROW_OVERHEAD_BYTES).alias("bytes")
    length_stats = materialize(
        with_length.groupBy("length").agg(F.count("*").alias("rows"), size_bytes),
        "lengths",
    )
    totals = length_stats.selectExpr(
        "sum(rows)", "sum(rows * length)", "sum(bytes)"
    ).first()
    document_count, term_count, total_bytes = (total or 0 for total in totals)

    # Range-partition by length, starting a new shard at each multiple of the shard size in cumulative bytes.
    keyed_stats = length_stats.withColumn("corpus", F.lit(0))
    byte_ranges = with_prefix_sums(
        keyed_stats, ["corpus"], ["length"], {"start": F.col("bytes")}
    )
    byte_ranges = byte_ranges.withColumn(
        "normaliser", scoring.normaliser(document_count, term_count)
    )
    shard_bytes = shards.shard_size(spark, total_bytes, _MIN_SHARD_BYTES, SHARD_BYTES)
    sharded = with_length.join(
        materialize_lookup_table(byte_ranges, "strata"), "length"
    ).selectExpr(
        f"(start + pmod(xxhash64(id), bytes)) DIV {shard_bytes} AS shard",
        "id",
        "normaliser",
        "text",
    )
    postings = sharded.groupBy("shard").applyInArrow(
        lambda rows: _index_shard(rows, scoring), _POSTINGS_SCHEMA
    )
    return LexicalIndex(materialize(postings, "lexical-index"), document_count, scoring)
