from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cinetally.llm.mixing import (
    MixingConfig,
    sample_capped_multinomial,
    compute_document_sizes,
    mix_sources,
    permute,
    assign_cyclic_weights,
)
from cinetally.session import configured
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, split_into_words
from tests.support import LARGE_DATA_CONF, assert_rows, collect_rows, table

# The sources sort by code point as B, a, c, d and null, so their weights are 1, 2, 3, 1 and 2.
DOC_SIZES_BY_SOURCE = {
    "B": [37] * 40 + [520],
    "a": [9, 11],
    "c": [0, 0],
    "d": [23] * 10,
    None: [25] * 30,
}
SMALL_BLOCKS = MixingConfig(block_words=16, shard_blocks=4)
ROWS = [
    (
        doc_id,
        "\n".join(f"w{doc_id}_{word}" for word in range(size)) or None,
        None,
        source,
    )
    for doc_id, (source, size) in enumerate(
        (source, size)
        for source, sizes in DOC_SIZES_BY_SOURCE.items()
        for size in sizes
    )
]


@pytest.fixture(scope="module")
def sizes(spark):
    return compute_document_sizes(
        make_corpus(spark, [*ROWS, ROWS[0], (None, "no id", None, "a")])
    )


@pytest.fixture(scope="module")
def mix(sizes):
    return mix_sources(sizes, assign_cyclic_weights(sizes), SMALL_BLOCKS)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 17, 1000])
def test_different_keys_produce_different_permutations(size):
    first, second = (
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (1, 99)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 10 or (first != second).mean() > 0.7


def test_capped_multinomial_matches_expected_distribution_and_respects_caps():
    rng = np.random.default_rng(0)
    counts = np.array(
        [
            sample_capped_multinomial(rng, 100, np.array([60_000, 40_000, 0]))
            for _ in range(500)
        ]
    )
    assert counts.mean(axis=0) == pytest.approx([60, 40, 0], abs=1) and counts[
        :, 0
    ].var() == pytest.approx(24, rel=0.2)
    assert sample_capped_multinomial(rng, 6, np.array([1, 2, 3])).tolist() == [1, 2, 3]


def test_small_sources_are_capped_at_three_epochs_and_excess_is_redistributed(mix):
    usage = mix.usage()
    by_source = usage.groupBy("source_size", "target").agg(F.sum("taken"), count("*"))
    capped_sources = [(20, 60.0, 60, 2), (0, 0.0, 0, 2), (230, 690.0, 690, 10)]
    assert_rows(
        by_source, [*capped_sources, (2000, 750.0, 750, 41), (750, 1500.0, 1500, 30)]
    )
    assert usage.filter("taken > 3 * size").isEmpty()


def test_slots_are_filled_contiguously_and_words_are_unique_per_epoch(mix):
    spans = mix.spans.orderBy("offset").collect()
    slot_sizes = Counter()
    for span in spans:
        assert span.offset == slot_sizes[span.shard, span.slot]
        slot_sizes[span.shard, span.slot] += span.length
    word_counts = Counter(
        (span.doc_id, span.epoch, span.start + n)
        for span in spans
        for n in range(span.length)
    )
    assert max(word_counts.values()) == 1 and max(slot_sizes.values()) == 16
    assert sum(length < 16 for length in slot_sizes.values()) == len(
        {(span.source, span.epoch) for span in spans}
    )
    assert max(Counter(shard for shard, _ in slot_sizes).values()) <= 5


def test_mix_is_independent_of_partitioning(spark, sizes, mix):
    with configured(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "19"}):
        assert_rows(
            mix_sources(sizes, assign_cyclic_weights(sizes), SMALL_BLOCKS).spans,
            collect_rows(mix.spans),
        )


def test_excerpt_words_match_sampled_spans(spark, mix):
    docs = make_corpus(spark, ROWS)
    excerpts = mix.excerpts(docs)
    assert excerpts.dtypes == docs.dtypes
    expected = Counter(
        f"w{span.doc_id}_{span.start + n}"
        for span in mix.spans.collect()
        for n in range(span.length)
    )
    rows = excerpts.collect()
    assert (
        Counter(word for row in rows for word in split_into_words(row.text)) == expected
    )
    assert [row.text for row in rows if row.doc_id == 41] == [ROWS[41][1]] * 3


def test_edge_case_texts_are_counted_and_unweighted_sources_are_not_sampled(spark):
    sizes = compute_document_sizes(
        make_corpus(
            spark, [*enumerate(EDGE_CASE_TEXTS), (50, "left out", None, "unweighted")]
        )
    )
    mix = mix_sources(
        sizes,
        table(spark, [(None, 1.0)], "source string, weight double"),
        MixingConfig(max_epochs=1),
    )
    expected = [
        (doc_id, len(split_into_words(text)), len(split_into_words(text)))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert_rows(mix.usage().select("doc_id", "size", "taken"), [*expected, (50, 2, 0)])


def test_empty_input(spark):
    sizes = compute_document_sizes(make_corpus(spark, []))
    assert mix_sources(sizes, assign_cyclic_weights(sizes)).usage().isEmpty()
