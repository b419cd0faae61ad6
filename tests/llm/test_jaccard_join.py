import random

import numpy as np
import pyarrow as pa
import pytest

from cinetally.llm import queries
from cinetally.llm.jaccard_join import (
    count_links,
    drop_near_duplicates,
    similarity_classes,
)
from cinetally.llm.set_tiles import SimilarityConfig, Signatures, bitmap_of
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_query_matches_sql,
    make_corpus,
    random_words,
    make_shingles,
    split_into_words,
)
from tests.support import assert_rows


@pytest.fixture(scope="module")
def awkward_texts() -> list[str | None]:
    """Build a loose near-duplicate cluster, a transitive chain, pairs at and below the threshold, and edge cases."""
    rng = random.Random(5)
    base_words = random_words(90, 1)
    chain_words = random_words(200, 2)
    cluster = []
    for i in range(50):
        edited = dict(enumerate(base_words)) | dict.fromkeys(
            rng.sample(range(0, 90, 9), i % 4), "edit"
        )
        cluster.append(list(edited.values())[: 90 - i % 7])
    chain = [chain_words[start : start + 60] for start in range(0, 60, 5)]
    at_threshold = random_words(54, 3)
    below_threshold = random_words(54, 4)
    word_lists = [
        *cluster,
        *chain,
        at_threshold,
        at_threshold[:44],
        below_threshold,
        below_threshold[:43],
    ]
    texts = [*map(" ".join, word_lists), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    return texts


def brute_force_matches(texts: list[str | None]) -> list[list[int]]:
    sets = [make_shingles(split_into_words(text)) for text in texts]
    return [
        [
            n
            for n, b in enumerate(sets)
            if b and b is not a and 100 * len(a & b) >= 80 * len(a | b)
        ]
        for a in sets
    ]


def test_query_matches_reference_sql(spark, recorded_data):
    assert_query_matches_sql(spark, queries.near_duplicate_classes, recorded_data)


def test_clusters_match_brute_force_with_small_blocks(spark, awkward_texts):
    adjacency, labels = brute_force_matches(awkward_texts), list(
        range(len(awkward_texts))
    )
    for _ in awkward_texts:
        labels = [
            min([label, *(labels[i] for i in neighbors)])
            for label, neighbors in zip(labels, adjacency)
        ]
    expected = [
        (n, len(make_shingles(split_into_words(text))), labels[n])
        for n, text in enumerate(awkward_texts)
    ]
    assert_rows(
        similarity_classes(
            make_corpus(spark, enumerate(awkward_texts)), block_documents=3
        ),
        expected,
    )


def test_link_counts_match_brute_force(spark, awkward_texts):
    link_counts = count_links(
        make_corpus(spark, enumerate(awkward_texts)), block_documents=8
    )
    assert_rows(link_counts, enumerate(map(len, brute_force_matches(awkward_texts))))


def test_bitmap_filter_prunes_dissimilar_sets_without_false_negatives():
    hashes = np.random.default_rng(0).integers(0, 2**63, 4000).astype(np.uint64)
    sets = [
        hashes[:500],
        hashes[:400],
        hashes[:625],
        hashes[55:555],
        hashes[500:1000],
        hashes[250:750],
    ]
    rows = pa.table(
        {"n_shingles": list(map(len, sets)), "bitmap": list(map(bitmap_of, sets))}
    )
    assert Signatures(rows, SimilarityConfig()).plausible(
        0, np.arange(1, 6)
    ).tolist() == [1, 2, 3]


def test_drop_near_duplicates_keeps_first_per_cluster_and_all_empty_texts(spark):
    docs = make_corpus(
        spark, [(1, "a b"), (1, "a b"), (2, "A  b"), (3, None), (4, None), (None, "c")]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows(deduplicated.select("doc_id"), [(1,), (3,), (4,)])


def test_empty_input(spark):
    assert similarity_classes(make_corpus(spark, [])).isEmpty()
