import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from awardlake.llm import queries
from awardlake.llm.packing import (
    split_into_pieces,
    assemble_sequences,
    assign_pieces_to_sequences,
    plan_best_fit,
)
from awardlake.llm.tokens import get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    generate_text,
    table,
    write_corpus,
)


def best_fit_loads(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        if candidate_bins := [
            index for index, load in enumerate(loads) if load + length <= capacity
        ]:
            loads[max(candidate_bins, key=loads.__getitem__)] += length
        else:
            loads.append(length)
    return sorted(loads)


def reference_token_ids(
    tokenizer_name: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 32), max_size=120))
def test_plan_matches_sequential_best_fit_decreasing(lengths):
    runs = plan_best_fit(Counter(lengths), 32)
    loads = defaultdict(int)
    for length, count in sorted(Counter(lengths).items(), reverse=True):
        for rank in range(count):
            run = [
                run for run in runs if run.length == length and run.first_rank <= rank
            ][-1]
            sequence_index, slot = divmod(rank - run.first_rank, run.each)
            assert (
                loads[run.first_sequence + sequence_index]
                == run.first_offset + slot * length
            )
            loads[run.first_sequence + sequence_index] += length
    assert sorted(loads.values()) == best_fit_loads(lengths, 32)


def test_plan_size_is_bounded_and_oversized_pieces_are_rejected():
    rng = random.Random(0)
    assert (
        len(
            plan_best_fit(
                {length: rng.randrange(10**9) for length in range(1, 1025)}, 1024
            )
        )
        < 10_000
    )
    with pytest.raises(ValueError):
        plan_best_fit({1025: 1}, 1024)


def test_packed_pieces_query_splits_and_packs_every_document(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(seed, 7 * seed) for seed in range(100)],
        generate_text(1, 60_000),
    ]
    rows = [
        *enumerate([*texts, " a" * 1023, " a" * 1024, " a" * 2047]),
        (None, "no id"),
        (4, "one"),
    ]
    documents_df = table(spark, rows).withColumns(
        {"length": F.lit("mine"), "offset": F.lit(1)}
    )
    packed_rows = queries.packed_pieces(
        spark, write_corpus(tmp_path, documents=documents_df)
    ).collect()

    expected = []
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(queries.PACKING_TOKENIZER, [text for _, text in rows])
    ):
        for piece_index, end in enumerate(
            range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)
        ):
            start = max(end - 1024, 0)
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    zlib.crc32(np.array(ids[start:end], "<u4")),
                )
            )
    assert to_sorted_tuples(row[:5] for row in packed_rows) == to_sorted_tuples(
        expected
    )

    loads = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert loads[row.sequence_id] == row.offset
        loads[row.sequence_id] += row.length
    assert sorted(loads.values()) == best_fit_loads(
        [row.length for row in packed_rows], 1024
    )


def test_sequences_contain_token_ids_from_custom_tokenizer(spark):
    texts = [generate_text(seed, seed) for seed in range(8)]
    pieces_df = split_into_pieces(
        table(spark, list(enumerate(texts))),
        get_tokenizer_path("word_bpe_49k.json"),
        2,
        capacity=40,
    )
    expected = reference_token_ids("word_bpe_49k.json", texts)
    sequences = assemble_sequences(
        assign_pieces_to_sequences(pieces_df.withColumn("key", F.lit(0)), capacity=40)
    ).collect()
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == list(
        range(8)
    )
    for row in sequences:
        assert np.frombuffer(row.ids, "<u4").tolist() == [
            token for doc_id in row.doc_ids for token in expected[doc_id]
        ]


def test_empty_table_returns_no_pieces(spark, tmp_path):
    assert (
        queries.packed_pieces(
            spark, write_corpus(tmp_path, documents=table(spark, []))
        ).collect()
        == []
    )
