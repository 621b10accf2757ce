"""Exact deduplication with Bloom filter pre-filtering, using only DataFrame functions.

The first pass adds each text's SHA-256 digest to a counting Bloom filter and keeps the cells hit at
least twice. The second pass probes the filter. Rows that do not match are guaranteed unique and
skip the shuffle; only the candidate duplicates are shuffled and compared by full digest.

All cells for a digest are in a single 64-bit word of fifteen 4-bit counters, and words are grouped
into blocks. A task hits few cells per block, so it emits its partial filter in sparse form: one row
per block, with four bytes per hit. Only words that can match a digest are stored. If those are too
many to broadcast, they are probed one shard at a time, so the false positive rate does not depend
on the input size.

Texts are compared on all their bytes regardless of length, and null is treated as an empty string.
Among duplicates, the row with the highest ``doc_id`` is kept; null ids sort lowest.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from awardlake.llm.corpus import row_struct
from awardlake.sources.scratch import (
    materialize_lookup_table,
    materialize,
    new_scratch_path,
)

# Number of filter words to broadcast at a time.
FILTER_WORDS = 1 << 22

_BLOCK_WORDS = 1 << 18
_NUM_PROBES = 3
_CELLS_PER_PROBE = 5
_NUM_PATTERNS = _CELLS_PER_PROBE**_NUM_PROBES
_COUNTER_BITS = 4
_MAX_COUNT = 15
_COUNTER_LOW_BITS_MASK = 0x111111111111111


def _digest(text: str) -> Column:
    return F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary"), 256)


def _int_div(number: Column, divisor: int) -> Column:
    return F.call_function("div", number, F.lit(divisor))


def _pattern_index() -> Column:
    """Return the index of the cell pattern that the digest maps to within its word."""
    return F.pmod(F.hash("digest"), F.lit(_NUM_PATTERNS))


def _cell_mask(pattern: Column) -> Column:
    """Build a mask with the low bit set in each of the pattern's counters, one per third of the word."""

    def probe_mask(probe: int) -> Column:
        index = (
            probe * _CELLS_PER_PROBE
            + _int_div(pattern, _CELLS_PER_PROBE**probe) % _CELLS_PER_PROBE
        )
        return F.call_function(
            "shiftleft", F.lit(1).cast("long"), (index * _COUNTER_BITS).cast("int")
        )

    return reduce(Column.bitwiseOR, map(probe_mask, range(_NUM_PROBES)))


def _word_index(words: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(words))


def _aggregate_counters(digests: DataFrame, words: int) -> DataFrame:
    """Aggregate hits per ``word`` into a count (``rows``), packed counters (``sums``) and a cell mask (``hit``)."""
    hits_df = digests.select(
        F.spark_partition_id().alias("task"),
        _int_div(_word_index(words), _BLOCK_WORDS).alias("block"),
        (_word_index(words) % _BLOCK_WORDS * _NUM_PATTERNS + _pattern_index())
        .cast("int")
        .alias("place"),
    )
    partial_blocks_df = hits_df.groupBy("task", "block").agg(
        F.collect_list("place").alias("places")
    )
    # Collapse identical hits within a task into one entry whose low bit flags a repeat. This keeps
    # blocks small even when a text is heavily duplicated.
    counts_df = partial_blocks_df.select(
        "task", "block", F.explode("places").alias("place")
    )
    counts_df = counts_df.groupBy("task", "block", "place").count()
    entry = F.col("place") * 2 + (F.col("count") > 1).cast("int")
    blocks_df = counts_df.groupBy("block").agg(F.collect_list(entry).alias("entries"))

    slot = _int_div(F.col("entry"), 2)
    hit_count = F.col("entry") % 2 + 1
    word = F.col("block") * _BLOCK_WORDS + _int_div(slot, _NUM_PATTERNS)
    mask = _cell_mask(slot % _NUM_PATTERNS)
    return (
        blocks_df.select("block", F.explode("entries").alias("entry"))
        .groupBy("block", word.alias("word"))
        .agg(
            F.sum(hit_count).alias("rows"),
            F.try_sum(mask * hit_count).alias("sums"),
            F.bit_or(mask).alias("hit"),
        )
    )


class DuplicateBloomFilter:
    """A Bloom filter containing every ``digest`` that occurs more than once in ``digests``."""

    def __init__(self, digests: DataFrame, max_words: int = FILTER_WORDS):
        self.words = 2 * digests.count() + 1
        high_bits = reduce(
            Column.bitwiseOR,
            [F.shiftright("sums", bit) for bit in range(1, _COUNTER_BITS)],
        )
        # If a counter may have overflowed, treat every cell hit in that word as repeated.
        repeat_bits = F.when(F.col("rows") > _MAX_COUNT, F.col("hit")).otherwise(
            high_bits.bitwiseAND(_COUNTER_LOW_BITS_MASK)
        )
        probe_width = _CELLS_PER_PROBE * _COUNTER_BITS
        can_match = [
            repeat_bits.bitwiseAND((1 << probe_width) - 1 << i * probe_width) != 0
            for i in range(_NUM_PROBES)
        ]
        matchable_df = _aggregate_counters(digests, self.words).filter(
            reduce(and_, can_match)
        )
        self.stored = materialize(
            matchable_df.select("word", repeat_bits.alias("bits")), "repeat-filter"
        )
        self.shards = self.stored.count() // max_words + 1

    def _holds(self) -> Column:
        mask = _cell_mask(_pattern_index())
        return (F.col("word") == _word_index(self.words)) & (
            F.col("bits").bitwiseAND(mask) == mask
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` by ``digest`` into guaranteed-unique rows and candidate duplicates, without a shuffle."""
        if self.shards > 1:
            probed_df = self._probe_by_shard(rows)
            return probed_df.filter("NOT suspect").drop("suspect"), probed_df.filter(
                "suspect"
            ).drop("suspect")
        filter_df = F.broadcast(self.stored)
        return rows.join(filter_df, self._holds(), "anti"), rows.join(
            filter_df, self._holds(), "semi"
        )

    def _probe_by_shard(self, rows: DataFrame) -> DataFrame:
        """Add a ``suspect`` flag by writing rows partitioned by shard and probing each shard in its own job."""
        spark = rows.sparkSession
        scratch_dir = new_scratch_path(rows.sparkSession, "repeat-shards")

        def stage_by_shard(df: DataFrame, word: Column, name: str) -> DataFrame:
            df = df.withColumn("shard", word % self.shards)
            df.write.partitionBy("shard").parquet(f"{scratch_dir}/{name}")
            return spark.read.schema(df.schema).parquet(f"{scratch_dir}/{name}")

        staged_dfs = stage_by_shard(
            rows, _word_index(self.words), "rows"
        ), stage_by_shard(self.stored, F.col("word"), "words")
        for shard in range(self.shards):
            shard_df, filter_df = (
                df.filter(F.col("shard") == shard) for df in staged_dfs
            )
            probed_df = shard_df.join(
                F.broadcast(filter_df), self._holds(), "left"
            ).select(*rows.columns, F.col("word").isNotNull().alias("suspect"))
            probed_df.write.mode("append").partitionBy("suspect").parquet(
                f"{scratch_dir}/probed"
            )
        return spark.read.schema(probed_df.schema).parquet(f"{scratch_dir}/probed")


def find_exact_duplicates(
    documents: DataFrame, text: str = "text", max_words: int = FILTER_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    Rows with the same id and text each count towards ``group_size`` and get the same ``kept`` flag.
    Other columns are ignored, and empty input produces no rows.
    """
    digests_df = materialize(
        documents.select("doc_id", _digest(text).alias("digest")), "digests"
    )
    unique_df, candidates_df = DuplicateBloomFilter(digests_df, max_words).split(
        digests_df
    )
    groups_df = candidates_df.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    singletons_df = unique_df.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    return singletons_df.unionByName(
        candidates_df.join(materialize_lookup_table(groups_df, "copies"), "digest")
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, text: str = "text", max_words: int = FILTER_WORDS
) -> DataFrame:
    """Return exactly one full row of ``documents`` per distinct text, even if entire rows are duplicated."""
    hashed_df = documents.select(
        row_struct(documents).alias("row"), _digest(text).alias("digest")
    )
    unique_df, candidates_df = DuplicateBloomFilter(
        hashed_df.select("digest"), max_words
    ).split(hashed_df)
    # Wrap the id in a struct so that max_by does not skip null ids.
    deduplicated_df = candidates_df.groupBy("digest").agg(
        F.max_by("row", F.struct("row.doc_id")).alias("row")
    )
    return unique_df.unionByName(deduplicated_df).select("row.*")
