"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

Two documents are linked if they share an LSH band and the weighted Jaccard similarity of their
shingles meets the threshold. Pairs below the threshold are never linked. A cluster (``class`` in
column names) is a connected component of these edges. The pairs in a bucket are never materialized:

1. Documents with identical shingles are deduplicated to one representative.
2. Each bucket member is verified against the bucket's hub, the member with the lowest total weight.
   This resolves duplicate groups of any size in linear time.
3. In buckets that still contain multiple clusters, members that overlap too little with all other
   clusters combined are pruned.
4. Documents from the same template collide in buckets without being similar. Similar documents also
   share one of their rarest shingles (prefix filtering), so a bucket is replaced by prefix groups
   when those are cheaper to compare.
5. Members of each remaining bucket or group are compared across clusters, in tiles of bounded size.

Words are split on whitespace and lower-cased. Null, empty and blank texts are treated as equal.
Rows that share a ``doc_id`` are one document. Rows with a null id are kept and belong to no cluster.
Long texts are never truncated. Other columns are ignored, and empty input produces an empty result.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from awardlake.llm.batches import to_list_array, map_slices
from awardlake.llm.corpus import row_struct, sanitize_text
from awardlake.llm.frequencies import compute_shingle_weights
from awardlake.llm.shingles import TfIdf, WeightedMinHash, lookup_indices, shingle
from awardlake.operators.components import component_roots
from awardlake.sources.scratch import materialize_lookup_table, materialize
from awardlake.sources.settings import SHUFFLE_CLEANUP_CONF, preferring

_EDGE_SCHEMA = "node long, other long"
_VERIFIED_EDGE_SCHEMA = f"{_EDGE_SCHEMA}, similarity double"
_LINKS_PER_TASK = 500_000
# Weights are broadcast for shingles in at least this fraction of documents, and joined for the rest.
_BROADCAST_SHARE = 0.01
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    A shingle's inverse document frequency is ``1 + ln(N / df)``, using exact counts over all N documents.
    Frequently duplicated text therefore has a lower weight, and edits reduce similarity more in a large
    group of near duplicates than in a pair. To limit this effect, ``df`` can be clamped to a minimum of
    ``max(rare_share * N, min_rare)``. The defaults apply no clamping.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    rare_share: float = 0.0
    min_rare: int = 1
    minhash: WeightedMinHash = WeightedMinHash()
    block_bytes: int = 512 << 10

    @property
    def least(self) -> float:
        return self.threshold - _ROUNDING_TOLERANCE

    def floors(self, document_count: int) -> tuple[float, float]:
        """Return the document frequency floor and the minimum frequency at which a weight is broadcast."""
        frequency_floor = max(self.rare_share * document_count, self.min_rare, 1)
        return frequency_floor, max(frequency_floor, _BROADCAST_SHARE * document_count)


def fit_tf_idf(texts: DataFrame, similarity: SimilarityConfig) -> TfIdf:
    """Fit TF-IDF weights from the exact document frequencies of the most frequent shingles.

    A frequent shingle gets at least half the cutoff count from slices where its relative frequency is
    at least half the cutoff. The first pass finds these candidates and the second counts them exactly.
    At any corpus size, there are no more candidates than there are shingles in 200 average documents.
    """
    document_count = texts.count()
    shingle_words = similarity.shingle_words
    frequency_floor, broadcast_cutoff = similarity.floors(document_count)

    def count_frequencies(
        predicate, min_frequency: float
    ) -> tuple[np.ndarray, np.ndarray]:
        def count_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hashes, counts = np.unique(
                    shingle(batch["text"], shingle_words).hashes, return_counts=True
                )
                mask = predicate(hashes, counts / len(batch))
                yield pa.record_batch({"shingle": hashes[mask], "df": counts[mask]})

        grouped = map_slices(
            texts.select("text"), count_shingles, "shingle long, df long"
        ).groupBy("shingle")
        totals = (
            grouped.agg(F.sum("df").alias("df"))
            .filter(F.col("df") >= min_frequency)
            .toArrow()
            .sort_by("shingle")
        )
        return totals["shingle"].to_numpy(), totals["df"].to_numpy()

    min_support = broadcast_cutoff / max(document_count, 1)
    candidates, _ = count_frequencies(
        lambda hashes, support: support >= min_support / 2, broadcast_cutoff / 2
    )
    candidates_bc = texts.sparkSession.sparkContext.broadcast(candidates)
    frequent_hashes, counts = count_frequencies(
        lambda hashes, support: lookup_indices(candidates_bc.value, hashes)
        < len(candidates_bc.value),
        broadcast_cutoff,
    )
    return TfIdf(
        shingle_words,
        frequent_hashes,
        1
        + np.log(
            max(document_count, frequency_floor) / np.append(counts, frequency_floor)
        ),
    )


def _with_joined_weights(
    texts: DataFrame, weights: TfIdf, similarity: SimilarityConfig
) -> DataFrame:
    """Add a ``joined`` column with the ``idf`` of shingles above the frequency floor but missing from ``weights``."""
    with preferring(texts.sparkSession, SHUFFLE_CLEANUP_CONF):
        doc_weights = materialize(
            compute_shingle_weights(
                texts, weights, similarity.floors(texts.count())[0]
            ),
            "weights",
        )
    # Force a sort-merge join: Spark would broadcast based on file size, but the arrays are far larger in memory.
    return texts.join(doc_weights.hint("merge"), "node", "left")


class _UnionFind:
    """Disjoint sets of nodes, each rooted at its smallest node."""

    def __init__(self):
        self.parents: dict[int, int] = {}

    def root(self, node: int) -> int:
        while (parent := self.parents.get(node, node)) != node:
            self.parents[node] = self.parents.get(parent, parent)
            node = self.parents[node]
        return node

    def merge(self, node: int, other: int) -> bool:
        """Merge the sets containing two nodes and return whether they were previously disjoint."""
        min_root, max_root = sorted((self.root(node), self.root(other)))
        if min_root != max_root:
            self.parents[max_root] = min_root
        return min_root != max_root


def _spanning_edges(edges: Iterable[tuple[int, int]]) -> pa.RecordBatch:
    """Reduce edges to a spanning forest in which each node points to the smallest node in its component."""
    union_find = _UnionFind()
    for edge in edges:
        union_find.merge(*edge)
    nodes = list(union_find.parents)
    return pa.record_batch(
        [
            pa.array(nodes, pa.int64()),
            pa.array(map(union_find.root, nodes), pa.int64()),
        ],
        ["node", "other"],
    )


def _find_component_roots(edges: DataFrame) -> DataFrame:
    """Run ``component_roots`` on materialized edges, merging within each partition first to save iterations."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _spanning_edges(
            edge for batch in batches for edge in zip(*batch.to_pydict().values())
        )

    edges = edges.select("node", "other")
    merged = edges.repartition(edges.count() // _LINKS_PER_TASK + 1).mapInArrow(
        merge_partition, _EDGE_SCHEMA
    )
    return materialize_lookup_table(component_roots(merged), "roots")


def _find_multi_cluster_keys(
    rows: DataFrame, key: str, *aggregations: Column
) -> DataFrame:
    """Return the ``key`` values that span more than one ``class``, with ``aggregations`` over their rows."""
    is_multi_cluster = (F.min("class") != F.max("class")).alias("differs")
    return (
        rows.groupBy(key)
        .agg(is_multi_cluster, *aggregations)
        .filter("differs")
        .drop("differs")
    )


def _assign_blocks(members: DataFrame, block_bytes: int) -> DataFrame:
    """Add each member's ``block`` within its bucket and the number of blocks to compare it with (``partners``).

    The largest cluster gets separate blocks, which need not be compared with each other. Members of
    other clusters are flagged ``is_minor``. Single-cluster buckets are dropped.
    """
    cluster_sizes = members.groupBy("bucket", "class").agg(F.sum("size").alias("size"))
    layouts = cluster_sizes.groupBy("bucket").agg(
        F.max_by("class", F.struct("size", "class")).alias("largest"),
        F.ceil((F.sum("size") - F.max("size")) / block_bytes).alias("minor_blocks"),
        F.ceil(F.max("size") / block_bytes).alias("major_blocks"),
    )
    with_layout = members.join(
        materialize_lookup_table(layouts.filter("minor_blocks > 0"), "layouts"),
        "bucket",
    )
    return with_layout.withColumn(
        "is_minor", F.col("class") != F.col("largest")
    ).selectExpr(
        *members.columns,
        "is_minor",
        "IF(is_minor, 0, minor_blocks)"
        " + pmod(xxhash64(node), IF(is_minor, minor_blocks, major_blocks)) AS block",
        "minor_blocks + IF(is_minor, major_blocks, 0) AS partners",
    )


def _cheaper_groups(
    by_band: DataFrame, by_prefix: DataFrame, block_bytes: int
) -> DataFrame:
    """Replace an LSH bucket with its members' prefix groups when that replicates them to fewer tiles.

    Every member of a replaced bucket joins all of its prefix groups, so similar pairs are still compared.
    """
    band_blocks = _assign_blocks(by_band, block_bytes)
    costs = band_blocks.selectExpr(
        "node", "partners AS by_band", "0 AS by_prefix"
    ).union(_assign_blocks(by_prefix, block_bytes).selectExpr("node", "0", "partners"))
    cost_ratios = costs.groupBy("node").agg(
        F.try_divide(F.sum("by_prefix"), F.sum("by_band")).alias("ratio")
    )
    saved_bytes = F.expr("sum(size * partners * (1 - ratio)) AS saved_bytes")
    savings = band_blocks.join(cost_ratios, "node").groupBy("bucket").agg(saved_bytes)
    replaced_buckets = materialize_lookup_table(
        savings.filter("saved_bytes > 0"), "dissolved"
    )
    regrouped = by_prefix.join(
        by_band.join(replaced_buckets, "bucket", "semi"), "node", "semi"
    )
    return materialize(
        by_band.join(replaced_buckets, "bucket", "anti").unionByName(regrouped),
        "groups",
    )


class _NearDuplicateSearch:
    """The stages of a near-duplicate search, sharing one broadcast of the corpus TF-IDF weights."""

    def __init__(self, texts: DataFrame, similarity: SimilarityConfig):
        tf_idf = fit_tf_idf(texts, similarity)
        self.texts = _with_joined_weights(texts, tf_idf, similarity)
        self.similarity = similarity
        self.shared = texts.sparkSession.sparkContext.broadcast(
            (tf_idf, similarity.minhash)
        )

    def sketches(self) -> DataFrame:
        models_bc = self.shared

        def compute_sketches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tf_idf, minhash = models_bc.value
            for batch in batches:
                vectors = tf_idf.vectors(batch["text"], batch["joined"])
                columns = {
                    "node": batch["node"],
                    "fingerprint": [vector.fingerprint() for vector in vectors],
                    "mass": [vector.weights.sum() for vector in vectors],
                    "buckets": to_list_array(minhash.buckets(vectors)),
                }
                yield pa.record_batch(columns)

        schema = "node long, fingerprint binary, mass double, buckets array<long>"
        with preferring(self.texts.sparkSession, SHUFFLE_CLEANUP_CONF):
            return materialize(
                map_slices(self.texts, compute_sketches, schema), "sketches"
            )

    def connect(self, representatives: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the edges between distinct texts, and the ``root`` of each node that is not a root itself."""
        bucket_entries = representatives.select(
            "node", "mass", F.explode("buckets").alias("bucket")
        )
        # Break ties in mass with a tiny hash-based jitter so that the hub does not depend on row order.
        jittered_mass = F.col("mass") * (1 + F.xxhash64("node") * 2.0**-83)
        buckets = bucket_entries.groupBy("bucket").agg(
            F.count("*").alias("size"),
            F.min_by("node", jittered_mass).alias("hub"),
            F.min("mass").alias("hub_mass"),
        )
        hubs = materialize_lookup_table(buckets.filter("size > 1").drop("size"), "hubs")
        members = materialize(bucket_entries.join(hubs, "bucket"), "members")
        candidate_texts = self.texts.join(
            materialize_lookup_table(members.select("node").distinct(), "suspects"),
            "node",
            "semi",
        )
        candidate_texts = candidate_texts.groupBy("node").agg(
            F.max("text").alias("text"), F.first("joined").alias("joined")
        )
        candidate_texts = materialize(candidate_texts, "suspect-texts")

        non_hubs = members.filter("node <> hub")
        hub_edges = materialize(self._links_to_hubs(non_hubs, candidate_texts), "links")
        roots = _find_component_roots(hub_edges)
        clustered = non_hubs.join(roots, "node", "left").select(
            "bucket", "node", F.coalesce("root", "node").alias("class")
        )
        mixed_buckets = _find_multi_cluster_keys(clustered, "bucket")
        unresolved = materialize(
            clustered.join(
                materialize_lookup_table(mixed_buckets, "mixed"), "bucket", "semi"
            ),
            "unsettled",
        )
        if unresolved.isEmpty():
            return hub_edges, roots
        cross_edges = materialize(
            self._links_in_tiles(
                self._contenders(unresolved, candidate_texts), candidate_texts
            ),
            "links",
        )
        root_edges = roots.select("node", F.col("root").alias("other"))
        return hub_edges.union(cross_edges), _find_component_roots(
            root_edges.union(cross_edges.select("node", "other"))
        )

    def _links_to_hubs(
        self, non_hubs: DataFrame, candidate_texts: DataFrame
    ) -> DataFrame:
        models_bc = self.shared
        threshold = self.similarity.least

        def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tf_idf = models_bc.value[0]
            for batch in batches:
                _, first_rows, hub_indices = np.unique(
                    batch["other"].to_numpy(), return_index=True, return_inverse=True
                )
                vectors = tf_idf.vectors(batch["text"], batch["joined"])
                hub_vectors = tf_idf.vectors(
                    batch["hub_text"].take(first_rows),
                    batch["hub_joined"].take(first_rows),
                )
                scores = np.array(
                    [
                        vector.similarity(hub_vectors[hub])
                        for vector, hub in zip(vectors, hub_indices)
                    ]
                )
                scored = batch.select(["node", "other"]).append_column(
                    "similarity", pa.array(scores)
                )
                yield scored.filter(scores >= threshold)

        # The ratio of the two total weights is an upper bound on the similarity.
        candidates = non_hubs.filter(F.col("hub_mass") >= threshold * F.col("mass"))
        pairs = candidates.selectExpr("node", "hub AS other").distinct()
        hub_texts = candidate_texts.toDF("other", "hub_text", "hub_joined")
        return map_slices(
            pairs.join(candidate_texts, "node").join(hub_texts, "other"),
            verify_pairs,
            _VERIFIED_EDGE_SCHEMA,
        )

    def _terms(self, members: DataFrame, candidate_texts: DataFrame) -> DataFrame:
        """Return one row per distinct member and ``shingle``, with its ``share`` of the member's total weight."""
        models_bc = self.shared

        def explode_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = models_bc.value[0].vectors(batch["text"], batch["joined"])
                row_indices = np.repeat(
                    np.arange(len(batch)), [len(vector.hashes) for vector in vectors]
                )
                columns = {
                    "node": batch["node"].take(row_indices),
                    "class": batch["class"].take(row_indices),
                    "shingle": np.concatenate([vector.hashes for vector in vectors]),
                    "share": np.concatenate(
                        [vector.weights / vector.weights.sum() for vector in vectors]
                    ),
                }
                yield pa.record_batch(columns)

        texts = candidate_texts.join(
            materialize_lookup_table(
                members.select("node", "class").distinct(), "members"
            ),
            "node",
        )
        return map_slices(
            texts, explode_shingles, "node long, class long, shingle long, share double"
        )

    def _contenders(
        self, unresolved: DataFrame, candidate_texts: DataFrame
    ) -> DataFrame:
        """Return the members that share enough shingle weight with other clusters to meet the threshold."""
        terms = self._terms(unresolved, candidate_texts)
        shared_shingles = _find_multi_cluster_keys(
            terms, "shingle", F.count("*").alias("holders")
        )
        shared_shingles = materialize_lookup_table(shared_shingles, "crossing")
        shared_by_node = terms.join(shared_shingles, "shingle", "semi").groupBy("node")
        eligible = shared_by_node.agg(F.sum("share").alias("reach")).filter(
            F.col("reach") >= self.similarity.least
        )
        sizes = candidate_texts.join(
            materialize_lookup_table(eligible, "reach"), "node", "semi"
        ).select("node", F.octet_length("text").alias("size"))
        sizes = materialize_lookup_table(sizes, "sizes")
        by_band = materialize(unresolved.join(sizes, "node"), "contenders")
        by_prefix = self._prefix_groups(
            self._terms(by_band, candidate_texts).join(shared_shingles, "shingle")
        )
        by_prefix = materialize(by_prefix.join(sizes, "node"), "prefix-groups")
        return _cheaper_groups(by_band, by_prefix, self.similarity.block_bytes)

    def _prefix_groups(self, terms: DataFrame) -> DataFrame:
        """Build prefix groups, keyed by ``bucket``, so that similar members of different clusters share a group.

        With shingles ordered from rare to common, the overlap of two documents lies entirely in the
        suffix starting at their first shared shingle. If they are similar, that suffix holds at least the
        threshold fraction of each document's weight. Shingles with identical members form a single group.
        """
        suffix_window = Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
        with_suffix_weight = terms.withColumn(
            "reach", F.sum("share").over(suffix_window)
        )
        prefixes = with_suffix_weight.filter(
            F.col("reach") >= self.similarity.least
        ).select("shingle", "node", "class")
        prefixes = materialize(prefixes, "prefixes")
        groups = _find_multi_cluster_keys(
            prefixes, "shingle", F.bit_xor(F.xxhash64("node")).alias("bucket")
        )
        return (
            prefixes.join(materialize_lookup_table(groups, "groups"), "shingle")
            .drop("shingle")
            .distinct()
        )

    def _links_in_tiles(
        self, candidates: DataFrame, candidate_texts: DataFrame
    ) -> DataFrame:
        """Compare each bucket's members in tiles (block pairs), skipping pairs within its largest cluster."""
        models_bc = self.shared
        threshold = self.similarity.least
        blocks = _assign_blocks(candidates, self.similarity.block_bytes).selectExpr(
            "bucket",
            "node",
            "class",
            "is_minor",
            "block",
            "explode(sequence(0, partners - 1)) AS partner",
        )
        tiles = blocks.withColumn(
            "tile",
            F.struct(F.least("block", "partner"), F.greatest("block", "partner")),
        )

        def compare_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("node")
            vectors = models_bc.value[0].vectors(
                tile["text"].combine_chunks(), tile["joined"].combine_chunks()
            )
            labels = tile["class"].to_numpy()
            weights = np.concatenate([vector.weights for vector in vectors])
            hashes, column_indices = np.unique(
                np.concatenate([vector.hashes for vector in vectors]),
                return_inverse=True,
            )
            offsets = np.cumsum([0] + [len(vector.hashes) for vector in vectors])
            total_weights = np.add.reduceat(weights, offsets[:-1])

            nodes = tile["node"].to_pylist()
            union_find = _UnionFind()
            edges = []
            for row in np.flatnonzero(tile["is_minor"].to_numpy()):
                dense = np.zeros(len(hashes))
                dense[column_indices[offsets[row] : offsets[row + 1]]] = vectors[
                    row
                ].weights
                overlap = np.add.reduceat(
                    np.minimum(dense[column_indices], weights), offsets[:-1]
                )
                scores = overlap / (total_weights + total_weights[row] - overlap)
                matches = np.flatnonzero(scores >= threshold)
                matched_labels, first_indices = np.unique(
                    labels[matches], return_index=True
                )
                for label, other_row in zip(
                    matched_labels.tolist(), matches[first_indices].tolist()
                ):
                    if union_find.merge(int(labels[row]), label):
                        edges.append(
                            {
                                "node": nodes[row],
                                "other": nodes[other_row],
                                "similarity": scores[other_row],
                            }
                        )
            schema = pa.schema(
                {"node": pa.int64(), "other": pa.int64(), "similarity": pa.float64()}
            )
            return pa.Table.from_pylist(edges, schema)

        return (
            tiles.join(candidate_texts, "node")
            .groupBy("bucket", "tile")
            .applyInArrow(compare_tile, _VERIFIED_EDGE_SCHEMA)
        )


class NearDuplicateClusters(NamedTuple):
    """Cluster assignments for a corpus and the verified edges that support them.

    ``members`` has one row per input row, with ``doc_id``, ``class_id`` (the smallest id in its cluster),
    ``kept`` (true for that id) and ``representative_id`` (the smallest id with identical shingles).

    ``links`` has pairs of representatives, where ``doc_id < other_id``, with their verified
    ``similarity``. These edges span every cluster; transitively connected pairs may be omitted.
    """

    members: DataFrame
    links: DataFrame

    def with_link_counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the degree of each member's representative in ``links``."""
        endpoints = self.links.select(
            F.explode(F.array("doc_id", "other_id")).alias("representative_id")
        )
        degrees = materialize_lookup_table(
            endpoints.groupBy("representative_id").count(), "link-counts"
        )
        with_degrees = self.members.join(degrees, "representative_id", "left")
        return with_degrees.select(
            *self.members.columns, F.coalesce("count", F.lit(0)).alias("n_links")
        )


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
) -> NearDuplicateClusters:
    """Cluster near-duplicate documents and return the assignments with the verified edges of each cluster."""
    texts = documents.select(
        F.col("doc_id").cast("long").alias("node"), sanitize_text(text).alias("text")
    )
    search = _NearDuplicateSearch(texts.filter("node IS NOT NULL"), similarity)
    sketches = search.sketches()
    by_fingerprint = sketches.groupBy("fingerprint").agg(
        F.min("node").alias("node"),
        F.count("*").alias("copies"),
        *[F.first(name).alias(name) for name in ("mass", "buckets")],
    )
    representatives = materialize(by_fingerprint, "originals")
    exact_duplicates = materialize_lookup_table(
        representatives.filter("copies > 1").select(
            "fingerprint", F.col("node").alias("original")
        ),
        "copied",
    )
    nodes = sketches.join(exact_duplicates, "fingerprint", "left").selectExpr(
        "node AS doc_id", "coalesce(original, node) AS node"
    )
    edges, roots = search.connect(representatives)
    assignments = nodes.join(roots, "node", "left").selectExpr(
        "doc_id", "coalesce(root, node) AS class_id", "node"
    )
    null_id_rows = texts.filter("node IS NULL").select("node", "node", "node")
    members = assignments.union(null_id_rows).selectExpr(
        "doc_id", "class_id", "doc_id <=> class_id AS kept", "node AS representative_id"
    )
    pairs = edges.groupBy(
        F.least("node", "other").alias("doc_id"),
        F.greatest("node", "other").alias("other_id"),
    )
    return NearDuplicateClusters(
        members, pairs.agg(F.max("similarity").alias("similarity"))
    )


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the smallest id in its cluster) and ``kept`` (true for that id)."""
    return cluster_near_duplicates(documents, similarity, text).members.drop(
        "representative_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
) -> DataFrame:
    """Remove near duplicates from ``documents``, preserving all columns and keeping one row per retained id."""
    assignments = find_near_duplicates(documents, similarity, text).filter(
        "doc_id IS NOT NULL"
    )
    by_id = assignments.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_ids = materialize_lookup_table(
        by_id.filter("NOT kept OR rows > 1"), "dropped"
    )
    rows = documents.select(
        "doc_id", F.col(text).alias("text"), row_struct(documents).alias("row")
    )
    retained = rows.join(affected_ids, "doc_id", "anti").select("row")
    if not (duplicate_ids := affected_ids.filter("kept")).isEmpty():
        deduplicated = (
            rows.join(duplicate_ids, "doc_id", "semi")
            .groupBy("doc_id")
            .agg(F.max_by("row", F.struct("text")).alias("row"))
        )
        retained = retained.union(deduplicated.select("row"))
    return retained.select("row.*")
