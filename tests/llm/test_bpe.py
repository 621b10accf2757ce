import hashlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from awardlake.llm import queries
from awardlake.llm.bpe import BytePairCodec, PrefixTable, Vocabulary
from awardlake.llm.tokens import SPLIT_PATTERN, get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    generate_text,
    table,
    write_corpus,
)

RANKS_PATH = get_tokenizer_path(queries.MULTILINGUAL_RANKS)
VOCABULARY = Vocabulary.load(RANKS_PATH)
REFERENCE_ENCODING = tiktoken.Encoding(
    "own", pat_str=SPLIT_PATTERN, mergeable_ranks=VOCABULARY.ranks, special_tokens={}
)

TEXT_FRAGMENTS = [
    *" \n\t\r\v\x1c\x85\xa0\u2003\u3000'sdtae.,!0é語🙂",
    "  ",
    "the",
    "ing",
    "'ll",
    "aaaa",
    "ს",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(max_codepoint=0x5FF), max_size=30
).map("".join)


def expected_ids(text: str | None) -> bytes:
    return np.array(REFERENCE_ENCODING.encode_ordinary(text or ""), "<u4").tobytes()


@settings(max_examples=1000, deadline=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=3))
def test_encode_matches_tiktoken_and_round_trips(texts):
    ids = VOCABULARY.encode(pa.array(["skipped", *texts])[1:])
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert VOCABULARY.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_concatenated_token_pairs_match_tiktoken():
    tokens = [token.decode(errors="ignore") for token in VOCABULARY.ranks]
    texts = [first + second.strip() for first, second in zip(tokens[::3], tokens[1::3])]
    assert VOCABULARY.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_out_of_order_and_unreachable_ranks_match_tiktoken():
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"abc": 256,
        b"bc": 257,
        b"ab": 258,
        b"xyz": 259,
        b"ca": 260,
    }
    reference_encoding = tiktoken.Encoding(
        "odd", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = ["xyz", "xyzx", "abcabc", "cabca", "ababc"]
    encoded = Vocabulary(ranks).encode(pa.array(texts)).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == list(
        map(reference_encoding.encode_ordinary, texts)
    )


@settings(max_examples=200, deadline=None)
@given(
    st.integers(0, 99),
    st.integers(0, 600),
    st.integers(0, 20),
    st.text("aehnst", max_size=8),
)
def test_prefix_table_matches_rebuild_after_append_and_replace(
    seed, start, num_removed, inserted
):
    data = generate_text(seed, 250).replace(" ", "").encode()
    prefix_table = PrefixTable(VOCABULARY, data[:start])
    prefix_table.append(data[start:])
    assert prefix_table.last == PrefixTable(VOCABULARY, data).last
    assert prefix_table.ids(start) == expected_ids(data[:start].decode())
    prefix_table.replace(start, start + num_removed, inserted.encode())
    assert (
        prefix_table.last
        == PrefixTable(
            VOCABULARY, data[:start] + inserted.encode() + data[start + num_removed :]
        ).last
    )


@settings(max_examples=1000, deadline=None)
@given(TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY)
def test_edit_matches_encoding_of_edited_text(prefix, removed, suffix, inserted):
    start = len(prefix.encode())
    ids = VOCABULARY.edit(
        expected_ids(prefix + removed + suffix),
        start,
        start + len(removed.encode()),
        inserted,
    )
    assert ids == expected_ids(prefix + inserted + suffix)


def test_decode_rejects_unknown_token_id():
    with pytest.raises(IndexError):
        VOCABULARY.decode(pa.array([np.array([60_000], "<u4").tobytes()]))


def test_round_trip_query_hashes_ids_and_decoded_bytes(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 500_000)]),
        (None, "no id"),
        (4, "one"),
    ]
    documents = table(spark, rows).withColumn("round_trip", F.lit("mine"))

    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        ids = expected_ids(text)
        return (
            doc_id,
            len(ids) // 4,
            *[
                hashlib.sha256(data).hexdigest()
                for data in (ids, (text or "").encode())
            ],
        )

    actual_df = queries.token_round_trips(
        spark, write_corpus(tmp_path, documents=documents)
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        build_expected_row(*row) for row in rows
    )


def test_codec_encodes_edits_and_decodes_columns(spark):
    codec = BytePairCodec(spark, RANKS_PATH)
    edits = [
        ("the cat sat", 4, 7, "walrus"),
        ("walk", None, None, "ing home"),
        (None, 0, None, "new"),
        ("a b", 1, 9, None),
    ]
    encoded_df = codec.with_ids(
        table(spark, edits, "text string, start int, stop int, new string")
    )
    edited_df = codec.with_decoded(codec.with_edit(encoded_df, "start", "stop", "new"))
    expected_texts = ["the walrus sat", "walking home", "new", "a"]
    assert to_sorted_tuples(edited_df.select("ids", "decoded")) == to_sorted_tuples(
        (expected_ids(text), text.encode()) for text in expected_texts
    )
    assert codec.with_round_trip(table(spark, [])).collect() == []
