import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cinetally.llm import queries
from cinetally.llm.packing import PackingConfig, first_fit, pack_documents
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, read_recorded_documents

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\u3000",
    "<|endoftext|>",
]
FRAGMENTS += ["'s", "é", "a", "the", "7", "."]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_token_ids_match_tokenizers_library(vocabulary, encode, texts):
    assert [ids.tolist() for ids in vocabulary.encode(pa.array(texts)).rows()] == list(
        map(encode, texts)
    )


def test_encodes_long_whitespace_runs(vocabulary, encode):
    texts = [
        "\n" * length + suffix
        for length in (127, 128, 129, 130, 131, 258)
        for suffix in ("", "a", " a")
    ]
    texts.append("\n" * 1_100_000 + "a")
    assert [ids.tolist() for ids in vocabulary.encode(pa.array(texts)).rows()] == list(
        map(encode, texts)
    )


@given(st.lists(st.integers(1, 20)))
@settings(deadline=None, database=None)
def test_first_fit_matches_linear_scan(sizes):
    remaining_capacity = [20] * len(sizes)
    expected = []
    for size in sizes:
        expected.append(
            next(
                bin_index
                for bin_index, capacity in enumerate(remaining_capacity)
                if capacity >= size
            )
        )
        remaining_capacity[expected[-1]] -= size
    assert first_fit(sizes, 20) == expected


def test_packs_each_recorded_token_once_with_minimal_padding(
    spark, recorded_data, encode
):
    tokens_by_doc = {
        row["doc_id"]: [*encode(row["text"]), 1]
        for row in read_recorded_documents(recorded_data)
    }
    pieces = queries.packed_pieces(spark, recorded_data).collect()
    packed_counts = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = np.array(tokens_by_doc[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(token_ids[piece.start :][: piece.length])
        packed_counts[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) == 2048 and sum(
        sequence_lengths.values()
    ) > 0.99 * 2048 * len(sequence_lengths)


def test_edge_case_rows_round_trip_across_multiple_groups(spark, vocabulary, encode):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, EDGE_CASE_TEXTS[4]), (None, "no id")]
    sequences = pack_documents(
        make_corpus(spark, rows),
        vocabulary,
        PackingConfig(length=600, group_bytes=20_000),
    ).collect()
    unpacked = []
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 600
        )
        assert not ids[sequence.n_tokens :].any()
        for piece in sequence.pieces:
            unpacked += [
                (str(piece.doc_id), piece.start + i, ids[piece.offset + i])
                for i in range(piece.length)
            ]
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    expected = [
        (str(doc_id), *token)
        for doc_id, text in rows
        for token in enumerate([*encode(text), 1])
    ]
    assert sorted(unpacked) == sorted(expected)


def test_empty_corpus_returns_no_sequences(spark, vocabulary):
    assert pack_documents(make_corpus(spark, []), vocabulary).isEmpty()


def test_duplicate_rows_are_distributed_across_groups(spark, vocabulary):
    sequences = pack_documents(
        make_corpus(spark, [(1, "again")] * 400),
        vocabulary,
        PackingConfig(group_bytes=2100),
    ).collect()
    assert (
        len(sequences) == 4
        and sum(len(sequence.pieces) for sequence in sequences) == 400
    )


def test_packing_is_independent_of_row_order_within_partitions(
    spark, vocabulary, tiny_batches
):
    docs_df = make_corpus(spark, [(i % 3 or None, "so " * (i % 7)) for i in range(200)])
    ascending_result, descending_result = (
        pack_documents(
            docs_df.sortWithinPartitions("text", ascending=ascending),
            vocabulary,
            PackingConfig(group_bytes=500),
        ).collect()
        for ascending in (True, False)
    )
    assert len(ascending_result) > 5 and sorted(ascending_result) == sorted(
        descending_result
    )


def test_packing_is_independent_of_partition_order(spark, vocabulary):
    first_df, second_df = (
        make_corpus(spark, [(doc_id, "so " * doc_id)] * 60) for doc_id in (1, 2)
    )
    forward_result, reversed_result = (
        pack_documents(docs_df, vocabulary, PackingConfig(group_bytes=300)).collect()
        for docs_df in (first_df.union(second_df), second_df.union(first_df))
    )
    assert sorted(forward_result) == sorted(reversed_result)
