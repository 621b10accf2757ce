import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from awardlake.llm import frequencies, near_dedup
from awardlake.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
    fit_tf_idf,
    cluster_near_duplicates,
)
from awardlake.llm.shingles import Vector, WeightedMinHash, shingle
from awardlake.sources import scratch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    replace_random_words,
    generate_text,
    table,
)

PASSAGE = generate_text(999, 120)


def corpus() -> list[tuple]:
    edit_chain = [generate_text(500, 300)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 4))
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(seed, 60) for seed in range(30)],
        *edit_chain,
        *[
            replace_random_words(generate_text(600, 200), seed, seed % 8)
            for seed in range(60)
        ],
        *[f"{PASSAGE} {generate_text(700 + seed, 2 + seed)}" for seed in range(30)],
        *[generate_text(800, 40).upper(), generate_text(800, 40).replace(" ", "\n")],
        *[
            generate_text(900, 30_000),
            replace_random_words(generate_text(900, 30_000), 1, 100),
            generate_text(900, 15_000),
        ],
        *["spam " * 300 + generate_text(seed, 3) for seed in range(3)],
    ]
    return list(enumerate(texts))


def brute_force_pairs(
    rows: list[tuple], config: SimilarityConfig
) -> dict[tuple[int, int], float]:
    def count_shingles(text: str | None) -> Counter:
        words = (text or "").lower().split()
        return Counter(
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        )

    term_freqs = {doc_id: count_shingles(text) for doc_id, text in rows}
    doc_freqs = Counter(term for terms in term_freqs.values() for term in terms)
    min_doc_freq = max(config.rare_share * len(rows), config.min_rare)
    weights = {
        doc_id: {
            term: (1 + math.log(count))
            * (1 + math.log(len(rows) / max(doc_freqs[term], min_doc_freq)))
            for term, count in terms.items()
        }
        for doc_id, terms in term_freqs.items()
    }
    total_weights = {doc_id: sum(vector.values()) for doc_id, vector in weights.items()}
    pairs = {}
    for (left_id, left), (right_id, right) in combinations(weights.items(), 2):
        intersection = sum(
            min(left[term], right[term]) for term in left.keys() & right.keys()
        )
        union = total_weights[left_id] + total_weights[right_id] - intersection
        if intersection >= (config.threshold - 1e-9) * union:
            pairs[left_id, right_id] = intersection / union if union else 1.0
    return pairs


def cluster_pairs(rows: list[tuple], pairs) -> dict[int, int]:
    clusters = {doc_id: doc_id for doc_id, _ in rows}
    for left_id, right_id in pairs:
        min_label, max_label = sorted((clusters[left_id], clusters[right_id]))
        clusters = {
            doc_id: min_label if label == max_label else label
            for doc_id, label in clusters.items()
        }
    return clusters


def brute_force_clusters(rows: list[tuple], config: SimilarityConfig) -> dict[int, int]:
    return cluster_pairs(rows, brute_force_pairs(rows, config))


@pytest.mark.parametrize(
    "minhash, broadcast_rows",
    # Single-row bands hash dissimilar texts to the same buckets, so most links come from the tiled comparison.
    [(WeightedMinHash(), 500_000), (WeightedMinHash(bands=8, rows=1), 0)],
)
def test_clusters_match_brute_force(spark, monkeypatch, minhash, broadcast_rows):
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(
        near_dedup, "_LINKS_PER_TASK", 500_000 if broadcast_rows else 100
    )
    rows = corpus()
    config = SimilarityConfig(minhash=minhash, block_bytes=8000)
    expected = brute_force_clusters(rows, config)
    assert 60 < len(set(expected.values())) < 120
    result = find_near_duplicates(
        table(spark, rows).withColumn("node", F.lit("mine")), config
    )
    assert to_sorted_tuples(result) == to_sorted_tuples(
        (doc_id, label, doc_id == label) for doc_id, label in expected.items()
    )


@pytest.mark.parametrize("min_rare, broadcast_rows", [(1, 0), (4, 500_000)])
def test_links_with_joined_weights_are_true_pairs_and_span_every_cluster(
    spark, monkeypatch, min_rare, broadcast_rows
):
    monkeypatch.setattr(near_dedup, "_BROADCAST_SHARE", 0.25)
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", broadcast_rows)
    minhash = WeightedMinHash(bands=8, rows=1)
    rows = corpus()
    config = SimilarityConfig(
        rare_share=0, min_rare=min_rare, minhash=minhash, block_bytes=8000
    )
    documents_df = table(spark, rows)
    expected = brute_force_pairs(rows, config)
    texts_df = documents_df.fillna("")
    assert not set(fit_tf_idf(texts_df, config).frequent) & set(
        shingle(pa.array([PASSAGE]), 5).hashes
    )

    result = cluster_near_duplicates(
        documents_df.withColumn("joined", F.lit("mine")), config
    )
    members = result.with_link_counts().collect()
    links = {
        (link.doc_id, link.other_id): link.similarity for link in result.links.collect()
    }
    assert links and links == pytest.approx({pair: expected[pair] for pair in links})
    representative_pairs = [
        (member.doc_id, member.representative_id) for member in members
    ]
    clusters = {member.doc_id: member.class_id for member in members}
    assert (
        clusters
        == cluster_pairs(rows, expected)
        == cluster_pairs(rows, [*links, *representative_pairs])
    )
    degrees = Counter(doc_id for pair in links for doc_id in pair)
    assert all(
        member.n_links == degrees[member.representative_id] for member in members
    )


def make_templated_pages(count: int) -> list[tuple]:
    """Generate pages from one template, plus a near duplicate of every 25th. Adjacent pages share a paragraph."""
    template = generate_text(998, 400)
    texts = [
        f"{template} {generate_text(2000 + page, 12)} {generate_text(2001 + page, 12)}"
        for page in range(count)
    ]
    return list(enumerate([*texts, *[f"{text} more" for text in texts[::25]]]))


def test_finds_duplicates_among_templated_pages_with_few_comparisons(
    spark, monkeypatch
):
    pair_counts = {}
    original_cheaper_groups = near_dedup._cheaper_groups

    def spy_cheaper_groups(band_buckets_df, *args):
        groups_df = original_cheaper_groups(band_buckets_df, *args)
        for name, members_df in (
            ("in buckets", band_buckets_df),
            ("compared", groups_df),
        ):
            bucket_sizes_df = members_df.groupBy("bucket").count()
            pair_counts[name] = bucket_sizes_df.selectExpr(
                "sum(count * (count - 1) div 2)"
            ).first()[0]
        return groups_df

    monkeypatch.setattr(near_dedup, "_cheaper_groups", spy_cheaper_groups)
    rows = make_templated_pages(2000)
    duplicates_df = (
        find_near_duplicates(table(spark, rows))
        .filter("NOT kept")
        .select("doc_id", "class_id")
    )
    assert to_sorted_tuples(duplicates_df) == to_sorted_tuples(
        (2000 + index, 25 * index) for index in range(80)
    )
    assert pair_counts["compared"] < len(rows) and pair_counts[
        "in buckets"
    ] == pytest.approx(156_821, rel=0.01)


def test_frequent_shingles_are_counted_exactly_and_downweighted(spark):
    texts = [
        f"{generate_text(seed, 20)} {PASSAGE if seed % 3 == 0 else ''}"
        for seed in range(90)
    ]
    weights = fit_tf_idf(table(spark, list(enumerate(texts))), SimilarityConfig())
    counts = Counter(shingle(pa.array(texts), 5).hashes)
    assert set(weights.frequent) == set(counts)
    assert {
        counts[shingle_hash] for shingle_hash in shingle(pa.array([PASSAGE]), 5).hashes
    } == {30}
    assert weights.idf[:-1] == pytest.approx(
        [1 + math.log(90 / counts[shingle_hash]) for shingle_hash in weights.frequent]
    )
    assert weights.idf[-1] == pytest.approx(1 + math.log(90))


def test_default_weights_use_exact_document_frequencies(spark, monkeypatch):
    monkeypatch.setattr(frequencies, "SHARD_BYTES", 20_000)
    texts = [
        f"{generate_text(seed, 8)} {generate_text(1000 + seed // 2, 8)} {generate_text(2000 + seed // 5, 8)}"
        for seed in range(900)
    ]
    nodes = [(index - 450) << 50 for index in range(len(texts))]
    df = table(spark, list(zip(nodes, texts)), "node long, text string")
    search = near_dedup._NearDuplicateSearch(df, SimilarityConfig())
    batch = search.texts.toArrow().sort_by("node").combine_chunks().to_batches()[0]
    vectors = search.shared.value[0].vectors(batch["text"], batch["joined"])

    hashes = shingle(pa.array(texts), 5).hashes
    counts = Counter(hashes)
    assert set(counts.values()) == {1, 2, 3, 5} and batch["node"].to_pylist() == nodes
    expected = [
        1 + math.log(len(texts) / counts[shingle_hash]) for shingle_hash in hashes
    ]
    assert np.concatenate([vector.weights for vector in vectors]) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("heavier", [1.0, 1.5, 6.0])
def test_minhash_collision_rate_approximates_weighted_jaccard(heavier):
    rng = np.random.RandomState(1)
    hashes = np.sort(rng.randint(1 << 48, size=600))
    first = Vector(hashes[:550], np.full(550, 2.0))
    second = Vector(hashes[50:], np.where(np.arange(550) % 2, 2.0, 2.0 * heavier))
    minhash = WeightedMinHash(bands=600, rows=5)
    collision_rate = np.mean(minhash.samples(first) == minhash.samples(second))
    assert collision_rate == pytest.approx(first.similarity(second), abs=0.03)


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (7, text),
        (3, replace_random_words(text, 1, 1)),
        (9, text),
        (5, other_text),
        (5, other_text),
        (None, text),
        (8, None),
        (11, ""),
    ]
    documents_df = table(spark, rows).withColumns(
        {"kept": F.lit("mine"), "row": F.lit(1)}
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert to_sorted_tuples(deduplicated_df) == to_sorted_tuples(
        (*rows[index], "mine", 1) for index in (1, 3, 5, 6)
    )


def test_empty_table_returns_no_clusters(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []
    result = cluster_near_duplicates(
        table(spark, []), SimilarityConfig(rare_share=0, min_rare=1)
    )
    assert result.with_link_counts().collect() == result.links.collect() == []


def test_rows_with_same_id_are_treated_as_one_document(spark):
    rows = [(1, PASSAGE), (1, generate_text(5, 120)), (2, generate_text(6, 120))]
    assert to_sorted_tuples(find_near_duplicates(table(spark, rows))) == [
        (1, 1, True),
        (1, 1, True),
        (2, 2, True),
    ]
