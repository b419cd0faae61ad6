import cProfile
import pstats

import numpy as np
import pytest

from cinetally.llm import queries
from cinetally.llm.arrays import Ragged, lengths_to_offsets, splitmix64
from cinetally.llm.compact_windows import band_windows, compact_windows
from cinetally.llm.passages import (
    PassageSearchConfig,
    find_repeated_passages,
    remove_passages,
)
from cinetally.llm.set_tiles import SimilarityConfig
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_words,
    read_recorded_documents,
    make_shingles,
    split_into_words,
)
from tests.support import assert_rows, table

PASSAGE = random_words(120, 0)


def pad_with_random_words(words: list[str], seed: int) -> str:
    return " ".join(
        [*random_words(seed, seed), *words, *random_words(70, -seed - 1000)]
    )


@pytest.mark.parametrize("alphabet", [1, 5, 1000])
def test_window_signatures_match_standalone_passage_signatures(alphabet):
    lengths, span = [0, 7, 8, 60, 3, 25], 8
    values = splitmix64(
        np.random.default_rng(0)
        .integers(1, alphabet + 1, sum(lengths))
        .astype(np.uint64)
    )
    windows = band_windows(
        Ragged(values, lengths_to_offsets(lengths)), span, band=1, hashes=2
    )
    actual = [
        (start, signature)
        for signature, first, last, _ in zip(*windows)
        for start in range(first, last + 1)
    ]
    starts = [
        start
        for offset, size in zip(lengths_to_offsets(lengths), lengths)
        for start in range(offset, offset + size - 7)
    ]
    standalone_windows = [
        band_windows(
            Ragged(values[start : start + span], lengths_to_offsets([span])), span, 1, 2
        )
        for start in starts
    ]
    assert actual == [
        (start, window.signature[0])
        for start, window in zip(starts, standalone_windows)
    ]


def first_hash(tokens: np.ndarray) -> np.ndarray:
    return tokens * (splitmix64(np.ones(1, np.uint64)) | 1)


@pytest.mark.parametrize("span", [1, 8, 46, 500])
def test_compact_windows_match_cartesian_subtrees_of_at_least_span_length(span):
    values = splitmix64(np.arange(1, 401, dtype=np.uint64))
    offsets = [0, 46, 46, 91, 400]

    def collect_subtree_windows(start, stop):
        if stop - start < span:
            return []
        pivot = start + first_hash(values[start:stop]).argmin()
        root_window = (
            values[pivot],
            max(start, pivot - span + 1),
            min(pivot, stop - span),
            pivot,
        )
        return [
            *collect_subtree_windows(start, pivot),
            root_window,
            *collect_subtree_windows(pivot + 1, stop),
        ]

    windows = compact_windows(Ragged(values, np.array(offsets)), span, 0)
    assert list(zip(*windows)) == sum(
        map(collect_subtree_windows, offsets, offsets[1:]), []
    )


def test_call_count_does_not_scale_with_tree_depth():
    def count_calls(length):
        values = splitmix64(np.arange(1, length + 1, dtype=np.uint64))
        sorted_tokens = Ragged(
            values[first_hash(values).argsort()], lengths_to_offsets([length])
        )
        # Warm up before profiling, since the first call also imports modules.
        compact_windows(sorted_tokens, 46, 0)
        with cProfile.Profile() as profile:
            windows = compact_windows(sorted_tokens, 46, 0)
        assert windows.pivot.tolist() == list(range(length - 45))
        return pstats.Stats(profile).total_calls

    assert count_calls(2000) < 2 * count_calls(50)


@pytest.mark.parametrize("percent", [1, 50, 80, 84, 100])
def test_min_shared_shingles_matches_similarity_threshold(percent):
    config = PassageSearchConfig(likeness=SimilarityConfig(percent=percent))
    assert config.min_shared == config.likeness.holds(np.arange(47), 46, 46).argmax()


def test_finds_exact_and_near_duplicates_but_skips_short_or_dissimilar_passages(spark):
    near_duplicate = [*PASSAGE[:60], "inserted", *PASSAGE[60:]]
    dissimilar = [word if i % 12 else "changed" for i, word in enumerate(PASSAGE)]
    fragments = " and ".join(
        " ".join(PASSAGE[start : start + 12]) for start in range(104, -1, -8)
    )
    texts = [
        fragments,
        pad_with_random_words(PASSAGE, 100),
        pad_with_random_words(PASSAGE[10:60], 31),
        pad_with_random_words(PASSAGE[10:59], 32),
        pad_with_random_words(near_duplicate, 33),
    ]
    rows = [
        *enumerate([*texts, pad_with_random_words(dissimilar, 34), *EDGE_CASE_TEXTS]),
        (2, texts[2]),
        (None, texts[1]),
        (99, EDGE_CASE_TEXTS[-1]),
    ]
    passages_df = find_repeated_passages(make_corpus(spark, rows))
    assert_rows(
        passages_df.drop("source_length", "similarity"),
        [(2, 31, 50, 1, 110), (4, 33, 121, 1, 100), (99, 0, 20_000, 14, 0)],
    )


def test_frequent_passage_matches_only_its_first_occurrence(spark, as_if_large):
    docs_df = make_corpus(
        spark,
        [
            (doc_id, pad_with_random_words(PASSAGE[:55], doc_id + 1))
            for doc_id in range(80)
        ],
    )
    assert_rows(
        find_repeated_passages(docs_df),
        [(doc_id, doc_id + 1, 55, 0, 1, 55, 1.0) for doc_id in range(1, 80)],
    )


def test_finds_full_duplicate_when_many_earlier_documents_share_its_prefix(
    spark, as_if_large
):
    common_prefix = PASSAGE[:40]
    rows = [
        (doc_id, pad_with_random_words(common_prefix, doc_id + 1))
        for doc_id in range(60)
    ]
    expected = []
    for i in range(150):
        passage = [*common_prefix, f"own{i}", *random_words(10, 5000 + i)]
        rows += [
            (500 + i, pad_with_random_words(passage, 100 + i)),
            (900 + i, pad_with_random_words(passage, 300 + i)),
        ]
        expected.append((900 + i, 300 + i, 51, 500 + i, 100 + i, 51, 1.0))
    assert_rows(find_repeated_passages(make_corpus(spark, rows)), expected)


def test_finds_source_whose_shingles_all_occur_in_earlier_documents(spark):
    excerpts = [PASSAGE[:47], PASSAGE[4:51]]
    # Prefix each excerpt with a recurring word so the excerpts are not deduplicated into a single occurrence.
    rows = [
        (doc_id, " ".join([f"before{doc_id // 2}", *excerpts[doc_id // 2 % 2]]))
        for doc_id in range(200)
    ]
    rows = [
        (doc_id, pad_with_random_words(text.split(), doc_id + 1))
        for doc_id, text in rows
    ]
    rows += [
        (500, pad_with_random_words(PASSAGE[:51], 300)),
        (900, pad_with_random_words(PASSAGE[:51], 301)),
    ]
    assert_rows(
        find_repeated_passages(make_corpus(spark, rows)),
        [(900, 301, 51, 500, 300, 51, 1.0)],
    )


def test_covers_overlapping_duplicates_from_two_offsets_in_one_source(spark):
    source = " ".join([*PASSAGE[55:], *random_words(200, 1), *PASSAGE[:65]])
    passages_df = find_repeated_passages(
        make_corpus(
            spark, [(1, source), (2, source), (3, pad_with_random_words(PASSAGE, 10))]
        )
    )
    spans = [
        range(row.start, row.start + row.length)
        for row in passages_df.filter("doc_id = 3").collect()
    ]
    assert set().union(*spans) == set(range(10, 130))


def test_covers_recorded_duplicates_and_reports_exact_jaccard_similarity(
    spark, recorded_data
):
    words_by_doc = {
        row["doc_id"]: split_into_words(row["text"])
        for row in read_recorded_documents(recorded_data)
    }
    covered_positions = set()
    for row in queries.repeated_passages(spark, recorded_data).collect():
        shingles = make_shingles(words_by_doc[row.doc_id][row.start :][: row.length])
        source_shingles = make_shingles(
            words_by_doc[row.source_doc_id][row.source_start :][: row.source_length]
        )
        assert row.source_doc_id < row.doc_id and row.length >= 50
        assert (
            row.similarity
            == len(shingles & source_shingles) / len(shingles | source_shingles)
            >= 0.8
        )
        covered_positions |= {
            (row.doc_id, row.start + offset) for offset in range(row.length)
        }
    first_doc_by_hash, duplicate_passages = {}, []
    for doc_id, words in sorted(words_by_doc.items()):
        for start in range(len(words) - 49):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words[start : start + 50])), doc_id
                )
                < doc_id
            ):
                duplicate_passages.append(
                    {(doc_id, start + offset) for offset in range(50)}
                )
    assert duplicate_passages and all(
        len(passage & covered_positions) >= 45 for passage in duplicate_passages
    )
    duplicate_positions = set().union(*duplicate_passages)
    assert duplicate_positions <= covered_positions


def test_removes_overlapping_passages_and_preserves_remaining_text(spark):
    docs_df = make_corpus(
        spark, [(1, " é b\nc  d e\tf"), (2, None), (3, "whole\ntext"), (4, "all gone")]
    )
    passages_df = table(
        spark,
        [(1, 1, 2), (1, 2, 2), (4, 0, 2)],
        "doc_id bigint, start bigint, length bigint",
    )
    assert_rows(
        remove_passages(docs_df, passages_df),
        [(1, " é e\tf", 3), (2, "", 0), (3, "whole\ntext", 0), (4, "", 2)],
    )


def test_empty_corpus_returns_no_passages(spark):
    assert find_repeated_passages(make_corpus(spark, [])).isEmpty()
