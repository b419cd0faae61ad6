import math
import random
import tracemalloc
from collections import Counter
from collections.abc import Callable

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cinetally.llm import queries
from cinetally.llm.arrays import Ragged, lengths_to_offsets
from cinetally.llm.attention import Architecture, AttentionModel
from cinetally.llm.lm_scoring import TrainingConfig, attention_scores, word_count_scores
from cinetally.session import configured
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    read_recorded_documents,
    split_into_words,
)
from tests.support import assert_rows, collect_rows

TOKENS = [b"a", b" b", b"C", b"1", b".", b" d", b"e"]
SMALL_ARCHITECTURE = Architecture(
    width=6, context=5, overlap=2, classes=24, embeddings=30
)


def make_ragged(sequences: list[list[int]]) -> Ragged:
    return Ragged(
        np.array(sum(sequences, []), np.uint16),
        lengths_to_offsets(list(map(len, sequences))),
    )


def expected_unigram_scores(
    texts: dict[int, str | None], held_out: set[int]
) -> list[tuple]:
    doc_tokens = {
        doc_id: [*split_into_words(text), None] for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for doc_id, tokens in doc_tokens.items()
        if doc_id not in held_out
        for token in tokens
    )
    total = counts.total()
    return [
        (
            doc_id,
            doc_id in held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        + (
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in doc_tokens.items()
    ]


def measure_peak_bytes(func: Callable[[], object]) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.fixture
def full_size_model() -> tuple[AttentionModel, np.ndarray, Ragged]:
    """Return a full-size model, random parameters and enough tokenized text to fill several batches."""
    model = AttentionModel(TOKENS, np.arange(8, 0, -1), Architecture())
    rng = np.random.default_rng(0)
    texts = make_ragged(
        [
            rng.integers(0, 7, length).tolist()
            for length in (0, 1, 31, 32, 33, 56, 12_000)
        ]
    )
    return (
        model,
        rng.normal(0, 1, len(model.initial_parameters(0))).astype(np.float32),
        texts,
    )


@pytest.fixture
def random_model() -> tuple[AttentionModel, np.ndarray]:
    model = AttentionModel(TOKENS, np.arange(8, 0, -1), SMALL_ARCHITECTURE)
    return model, np.random.default_rng(0).normal(
        0, 0.5, len(model.initial_parameters(0))
    )


def test_gradient_matches_finite_differences(random_model):
    model, parameters = random_model
    text = [3, 0, 0]
    direction = np.random.default_rng(1).normal(0, 1e-5, len(parameters))
    gradient = model.gradient(
        parameters, np.array([[7, *text, 7, 2]]), np.array([[1.0, 1, 1, 1, 0]])
    )
    before, after = (
        model.log10_probabilities(parameters + sign * direction, make_ragged([text]))[0]
        for sign in (-1, 1)
    )
    assert (before - after) / math.log10(2) == pytest.approx(
        2 * gradient @ direction, rel=1e-5
    )


@pytest.mark.parametrize("length", [0, 1, 4, 5, 6, 7, 8, 30])
def test_overlapping_windows_score_each_token_once(length):
    counts = np.arange(8, 0, -1)
    text = [i % 7 for i in range(length)]
    model = AttentionModel(TOKENS, counts, SMALL_ARCHITECTURE)
    expected = np.log10((counts + 0.1) / (counts + 0.1).sum())[[*text, 7]].sum()
    assert model.log10_probabilities(
        model.initial_parameters(0), make_ragged([[1], text, []])
    )[1] == pytest.approx(expected)


def test_score_matches_reference_model_with_full_vocabulary_normalization(random_model):
    def approx_exp2(x: np.ndarray) -> np.ndarray:
        return 2 ** np.floor(x) * (1 + x % 1)

    model, parameters = random_model
    weights = model.weights(parameters)
    text = [3, 0, 0, 6, 1, 2, 5, 4, 4, 1]
    frequencies = np.arange(8, 0, -1) + 0.1
    expected = 0.0
    for pos, target in enumerate([*text, 7]):
        start = max(0, (pos - SMALL_ARCHITECTURE.overlap) // 3 * 3)
        indices = [
            SMALL_ARCHITECTURE.classes + token if token < 6 else model.class_of[token]
            for token in [7, *text][start : pos + 1]
        ]
        inputs = weights.embedding[indices] + weights.position[: len(indices)]
        attention = approx_exp2(inputs @ (inputs[-1] @ weights.query) / math.log(2))
        hidden = inputs[-1] + attention / attention.sum() @ inputs @ weights.value
        unnormalized_probs = (
            frequencies
            * approx_exp2(
                hidden / np.sqrt(np.mean(hidden**2) + 1e-6) @ weights.output
            )[model.class_of]
        )
        expected += math.log10(unnormalized_probs[target] / unnormalized_probs.sum())
    assert model.log10_probabilities(parameters, make_ragged([text]))[
        0
    ] == pytest.approx(expected)


def test_score_is_independent_of_other_texts_in_batch(random_model):
    model, parameters = random_model
    text = [1, 2, 3, 4, 5, 6, 0, 1, 2]
    single, batched = (
        model.log10_probabilities(parameters, make_ragged(texts))
        for texts in ([text], [[6, 6], text, [5] * 9])
    )
    assert single[0] == pytest.approx(batched[1], rel=1e-12)


def test_float32_scores_match_float64(full_size_model):
    model, parameters, texts = full_size_model
    float64_scores = model.log10_probabilities(parameters.astype(np.float64), texts)
    assert model.log10_probabilities(parameters, texts) == pytest.approx(
        float64_scores, rel=1e-5
    )


def test_training_peak_memory_fits_in_cpu_cache(full_size_model):
    model, parameters, texts = full_size_model
    assert measure_peak_bytes(lambda: model.trained(parameters, texts, 0)) < 4 << 20


def test_scoring_peak_memory_is_limited_to_one_batch_of_activations(full_size_model):
    model, parameters, texts = full_size_model
    assert (
        measure_peak_bytes(lambda: model.log10_probabilities(parameters, texts))
        < 3 << 20
    )


def test_attention_learns_dependencies_beyond_previous_token():
    rng = random.Random(0)
    texts = [[token, 4, token] for token in rng.choices([0, 1, 2, 3], k=60_000)]
    counts = np.array([2, 2, 2, 2, 4, 0, 0, 4]) * 100
    model = AttentionModel(
        TOKENS, counts, Architecture(context=4, overlap=1, classes=28)
    )
    parameters = model.trained(model.initial_parameters(0), make_ragged(texts), 0)
    match_score, mismatch_score = model.log10_probabilities(
        parameters, make_ragged([[2, 4, 2], [2, 4, 3]])
    )
    assert match_score > math.log10(0.2) and mismatch_score < math.log10(0.01)


def test_recorded_scores_match_brute_force_and_model_beats_unigram_baseline(
    spark, recorded_data, vocabulary
):
    result = queries.language_model_scores(spark, recorded_data)
    held_out = result.filter("held_out").collect()
    texts = {
        row["doc_id"]: row["text"] for row in read_recorded_documents(recorded_data)
    }
    assert_rows(
        result.drop("score", "n_subwords"),
        expected_unigram_scores(texts, {row.doc_id for row in held_out}),
    )
    is_held_out = col("doc_id").isin([row.doc_id for row in held_out])
    baseline = attention_scores(
        make_corpus(spark, texts.items()),
        is_held_out,
        vocabulary,
        TrainingConfig(rounds=0),
    )
    assert (
        sum(row.score for row in held_out)
        > 0.85 * baseline.filter(is_held_out).agg(F.sum("score")).first()[0]
    )


@pytest.mark.parametrize("held_out", [{0, 4, 6}, set(range(20))])
def test_word_count_scores_handle_edge_case_rows(spark, held_out):
    docs = make_corpus(spark, [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, "one")])
    expected = expected_unigram_scores(dict(enumerate(EDGE_CASE_TEXTS)), held_out)
    assert_rows(word_count_scores(docs, col("doc_id").isin(held_out)), expected)


def test_edge_case_scores_are_independent_of_partitioning_and_held_out_texts(
    spark, vocabulary
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, "one")]
    config = TrainingConfig(rounds=2, shard_tokens=10_000)
    scores = collect_rows(
        attention_scores(
            make_corpus(spark, rows), col("doc_id") > 50, vocabulary, config
        )
    )
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        -math.inf < score < 0 for _, score, _ in scores
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "11"}):
        docs = make_corpus(spark, [*rows, (99, "so what")]).coalesce(1)
        rescored = attention_scores(
            docs, col("doc_id") > 50, vocabulary, config
        ).filter("doc_id < 99")
    assert sorted(collect_rows(rescored)) == [
        pytest.approx(row, rel=1e-5) for row in sorted(scores)
    ]


def test_empty_input(spark, vocabulary):
    assert word_count_scores(make_corpus(spark, []), lit(False)).isEmpty()
    assert attention_scores(make_corpus(spark, []), lit(False), vocabulary).isEmpty()
