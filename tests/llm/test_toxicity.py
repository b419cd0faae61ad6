"""Tests for the toxicity classifier. The insults are synthetic training data."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cinetally.llm import queries, toxicity
from cinetally.llm.sentences import Sentences
from cinetally.llm.string_kernel import SubsequenceKernel
from cinetally.llm.toxicity import (
    THRESHOLD,
    TrainingConfig,
    drop_toxic,
    train_toxicity_model,
    score_toxicity,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, random_words
from tests.support import assert_rows, table

INSULTS = ["numskull", "halfwit", "scoundrel"]
LABEL_COLUMNS = "doc_id bigint, toxic int"


def make_sentence(seed: int, *extra_words: str) -> str:
    words = [*random_words(8, seed), *extra_words]
    random.Random(seed).shuffle(words)
    return " ".join(words) + "."


@pytest.fixture(scope="module")
def model(spark):
    texts = [make_sentence(doc_id, *INSULTS[doc_id % 9 :][:1]) for doc_id in range(360)]
    labels = [
        *((doc_id, int(doc_id % 9 < 3)) for doc_id in range(360)),
        (0, 1),
        (360, None),
        (None, 1),
        (361, 0),
    ]
    docs_df = make_corpus(
        spark, [*enumerate([*texts, "unlabelled", None]), (0, texts[0])]
    )
    return train_toxicity_model(
        docs_df, table(spark, labels, LABEL_COLUMNS), TrainingConfig(sample_rows=200)
    )


def test_subsequence_kernel_matches_reference_implementation():
    def vectorize(word: str) -> Counter:
        weights, padded = Counter(), f" {word} "
        for first, second, third in combinations(range(len(padded)), 3):
            if third - first <= 4:
                weights[padded[first] + padded[second] + padded[third]] += 0.7 ** (
                    third - first - 2
                )
        return weights

    def compute_kernel(a: Counter, b: Counter) -> float:
        return (
            (
                sum(a[key] * b[key] for key in a)
                / math.hypot(*a.values())
                / math.hypot(*b.values())
            )
            ** 3
            if a
            else 0
        )

    landmarks = ["banana", "a", "größe"]
    words = ["bandana", "", "a", "aaaaaaa", "grösse", "banana"]
    expected = [
        [compute_kernel(vectorize(word), vectorize(landmark)) for landmark in landmarks]
        for word in words
    ]
    assert SubsequenceKernel(pa.array(landmarks)).matrix(
        pa.array(words)
    ) == pytest.approx(np.array(expected), abs=1e-5)


def test_nystrom_features_reproduce_landmark_kernel_matrix():
    kernel = SubsequenceKernel(pa.array(["banana", "bandana", "cabana", "banana"]))
    features = kernel.matrix(kernel.landmarks) @ kernel.whitening()
    assert features @ features.T == pytest.approx(
        kernel.matrix(kernel.landmarks), abs=1e-4
    )


def test_sentence_splitting_preserves_all_words():
    parsed = Sentences.of(
        pa.array(["ignored", "One, T.w.o! three", "", "x" * 30 + " ok" * 30])[1:]
    )
    sentences = [
        parsed.vocabulary.take(word_ids).to_pylist() for word_ids in parsed.words.rows()
    ]
    assert sentences == [
        ["one", "two"],
        ["three"],
        [""],
        ["x" * 24, "x" * 6, *["ok"] * 22],
        ["ok"] * 8,
    ]
    assert parsed.bounds.tolist() == [0, 2, 3, 5]


def test_predicts_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }
    rows = queries.toxicity_scores(spark, data_dir).filter("held_out").collect()
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] > 6 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 50 * confusion_matrix[0, 1]
    )


def test_detects_insults_when_obfuscated_or_at_end_of_long_text(model):
    obfuscated_insults = [
        "NUMSKULL",
        "numsskull",
        "halfxwit",
        "h a l f w i t",
        "s.c.o.u.n.d.r.e.l",
        "scoundrell",
    ]
    clean_texts = [make_sentence(seed) for seed in range(1000, 1200)]
    toxic_texts = [
        *(make_sentence(500, word) for word in obfuscated_insults),
        " ".join([*clean_texts, make_sentence(501, "halfwit")]),
    ]
    assert (model.scores(pa.array(toxic_texts)) >= THRESHOLD).all()
    assert (
        model.scores(pa.array([*clean_texts, " ".join(clean_texts)])) < THRESHOLD
    ).all()


def test_training_uses_every_sampled_sentence(spark, monkeypatch):
    original_fit = toxicity.support_vector_machine
    label_counts = []

    def fit_spy(features, signs, cost):
        label_counts.append(Counter(signs))
        return original_fit(features, signs, cost)

    monkeypatch.setattr(toxicity, "support_vector_machine", fit_spy)
    # Use the same sentence for both labels so every negative example stays within the SVM margin.
    docs_df = make_corpus(
        spark,
        [
            (0, " ".join(["you halfwit."] * 10_000)),
            (1, " ".join(["you halfwit."] * 4000)),
        ],
    )
    train_toxicity_model(docs_df, table(spark, [(0, 0), (1, 1)], LABEL_COLUMNS))
    assert label_counts[-1] == {1: 4000 + 4000 // 4, -1: 10_000}


def test_edge_case_rows_are_scored_and_retained(spark, model):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, "fine")]
    docs_df = make_corpus(spark, [*clean_rows, (50, make_sentence(7, "halfwit"))])
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows(filtered_df.select("doc_id", "text"), clean_rows)
    assert (
        score_toxicity(docs_df, model).filter("score BETWEEN 0 AND 1").count()
        == len(clean_rows) + 1
    )


def test_model_trained_without_labels_scores_zero(spark):
    model = train_toxicity_model(
        make_corpus(spark, []), table(spark, [], LABEL_COLUMNS)
    )
    assert_rows(
        score_toxicity(make_corpus(spark, [(1, "halfwit"), (2, None)]), model),
        [(1, 0.0), (2, 0.0)],
    )
    assert score_toxicity(make_corpus(spark, []), model).isEmpty()
