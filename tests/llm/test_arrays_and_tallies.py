from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cinetally.llm import tallies
from cinetally.llm.arrays import Ragged, slice_batches
from cinetally.llm.components import propagate_min_ids
from cinetally.llm.corpus import select_texts
from cinetally.llm.shingles import shingle_sets, word_hashes, word_starts
from cinetally.llm.tallies import ChunkedCorpus, Entries
from tests.llm.support import make_corpus, make_shingles, split_into_words
from tests.support import assert_rows, table

TEXTS = st.lists(
    st.text("aAb \n\x00É\xa0", max_size=60) | st.text("ab", min_size=7, max_size=20),
    min_size=1,
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_map_one_to_one_to_hashes(texts):
    hashes = word_hashes(pa.array(texts))
    words = [split_into_words(text) for text in texts]
    starts = word_starts(Ragged.of_bytes(pa.array(texts)))
    assert list(hashes.lengths) == list(starts.lengths) == list(map(len, words))
    pairs = set(zip(hashes.values.tolist(), sum(words, [])))
    assert (
        len(pairs)
        == len(set(hashes.values.tolist()))
        == len({word for _, word in pairs})
    )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashed = [set(row.tolist()) for row in shingle_sets(pa.array(texts), 5).rows()]
    unhashed = [make_shingles(split_into_words(text)) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


def test_slice_batches_preserves_rows_and_limits_bytes():
    batch = pa.record_batch({"text": ["ab", "", "c" * 50, "d", "ef", "g"]})
    parts = [
        part["text"].to_pylist()
        for part in slice_batches([batch.slice(0, 0), batch], 4)
    ]
    assert parts == [["ab", "", "c" * 50], ["d", "ef", "g"]]


def test_tally_returns_count_and_first_occurrence_per_key(spark, monkeypatch):
    monkeypatch.setattr(tallies, "CHUNK_BYTES", 200)
    doc_ids = [-(2**63), -5, *range(60), 2**63 - 1]
    doc_keys = {
        doc_id: [7, -(doc_id % 11) << 50, doc_id % 1000 + 100, 7] for doc_id in doc_ids
    }

    def extract_entries(chunk):
        keys = np.array(
            [text.split() for text in chunk["text"].to_pylist()], np.int64
        ).ravel()
        entries = Entries(
            keys,
            np.ones_like(keys),
            chunk["doc_id"].to_numpy().repeat(4),
            np.arange(len(keys)) % 4,
        )
        return entries, lambda totals: pa.table(totals._asdict())

    docs = select_texts(
        make_corpus(
            spark,
            [(doc_id, " ".join(map(str, keys))) for doc_id, keys in doc_keys.items()],
        )
    )
    result = ChunkedCorpus(docs).tally(
        extract_entries, "key bigint, count bigint, doc_id bigint, position bigint"
    )
    occurrences = [
        (key, doc_id, position)
        for doc_id, keys in doc_keys.items()
        for position, key in enumerate(keys)
    ]
    counts = Counter(key for key, *_ in occurrences)
    first_seen = {key: loc for key, *loc in reversed(occurrences)}
    assert_rows(
        result, [(key, counts[key], *first_seen[key]) for key, *_ in occurrences]
    )


def test_min_id_propagates_through_shuffled_chain(spark):
    chain = np.random.default_rng(1).permutation(40).tolist()
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (101, 100)
    ] * 2
    result = propagate_min_ids(table(spark, edges, "doc_id bigint, linked_id bigint"))
    assert_rows(result, [*((doc_id, 0) for doc_id in range(1, 40)), (101, 100)])
