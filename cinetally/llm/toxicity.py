"""Toxicity scoring with a sentence-level SVM, using a subsequence string kernel and Nystroem landmarks.

The kernel between two sentences is the sum of `SubsequenceKernel` over their word pairs. A sentence's margin is
therefore a sum over its words, so the kernel is evaluated only once per distinct word in a batch.

Labels may apply to sentences or longer texts. All sentences of a clean text are treated as clean. In a toxic text,
the sentences whose words best explain the labels across all texts are treated as toxic. The training data is
augmented with obfuscated copies of those words (one character inserted), each added as its own toxic sentence.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, octet_length, xxhash64

from cinetally.llm.arrays import Ragged, lengths_to_offsets, ranges, slice_batches
from cinetally.llm.corpus import select_texts, sanitized_text
from cinetally.llm.sentences import Sentences
from cinetally.llm.string_kernel import SubsequenceKernel
from cinetally.workspace import cached

THRESHOLD = 0.3

_BATCH_BYTES = 8 << 20
_ATTRIBUTION_ITERATIONS = 8
# Maximum clean sentences added per round of hard negative mining, which runs until no others would change the fit.
_SENTENCES_PER_STEP = 3000
_SVM_COST = 10.0


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training on a random sample of whole texts, capped at `sample_rows` and `sample_bytes` per label.

    Texts larger than 1/16 of `sample_bytes` are excluded. The fit accounts for all toxic and clean sentences in
    the sample. Half of the `landmarks` are toxic words.
    """

    sample_rows: int = 20_000
    sample_bytes: int = 6 << 20
    landmarks: int = 256
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM. Landmark coefficients and a bias give sentence margins, which `calibration` maps to a text score."""

    kernel: SubsequenceKernel
    coefficients: np.ndarray
    bias: float
    calibration: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        sentences = Sentences.of(texts)
        margins = sentences.sums(
            self.kernel.combine(sentences.vocabulary, self.coefficients)
        )
        return _sigmoid(_calibration_features(margins, self.bias) @ self.calibration)


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to the documents whose `doc_id` has a `toxic` label of 0 or 1. Duplicate texts count once.

    If either class is missing, return a constant model that scores 1 if all examples were toxic and 0 otherwise.
    """
    sample = _sample_training_data(docs, labels, config)
    is_toxic = sample["toxic"].to_numpy()
    if is_toxic.all() or not is_toxic.any():
        constant_calibration = np.array([0, 0, 1e3 if is_toxic.any() else -1e3])
        return ToxicityModel(
            SubsequenceKernel(pa.array([], pa.string())),
            np.zeros(0, np.float32),
            0.0,
            constant_calibration,
        )

    sentences = Sentences.of(sample["text"].combine_chunks())
    word_scores, attributions = _estimate_word_toxicity(sentences, is_toxic)
    is_clean = np.repeat(~is_toxic, np.diff(sentences.bounds))
    kernel = SubsequenceKernel(
        _choose_landmarks(sentences, is_clean, attributions, config.landmarks)
    )
    toxic_indices = _select_toxic_sentences(sentences.sums(word_scores), is_clean)
    rng = np.random.default_rng(config.seed)
    toxic_rows = _kernel_rows(kernel, sentences, rng.permutation(toxic_indices))
    obfuscated_rows = kernel.matrix(
        _generate_obfuscated_words(
            sentences.vocabulary, attributions, len(toxic_rows) // 4, rng
        )
    )
    clean_indices = rng.permutation(np.flatnonzero(is_clean))
    coefficients, bias = _fit_svm(
        kernel, np.concatenate([toxic_rows, obfuscated_rows]), sentences, clean_indices
    )
    features = _calibration_features(
        sentences.sums(kernel.combine(sentences.vocabulary, coefficients)), bias
    )
    weights = sample["of_label"].to_numpy() / np.where(
        is_toxic, is_toxic.sum(), (~is_toxic).sum()
    )
    return ToxicityModel(
        kernel,
        coefficients,
        bias,
        _logistic_regression(features, is_toxic, weights / weights.mean()),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, the estimated probability that its text is toxic.

    A null or empty text is treated as one sentence with no words and gets a low score. Rows are scored
    independently, so duplicate rows and null ids pass through.
    """
    return select_texts(docs).select("doc_id", _score_column(model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    return docs.filter(_score_column(model) < threshold)


def _score_column(model: ToxicityModel) -> Column:
    def score(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})], _BATCH_BYTES)
        return pa.array(
            np.concatenate(
                [np.empty(0), *(model.scores(batch["text"]) for batch in batches)]
            )
        )

    return arrow_udf(score, "double")(sanitized_text())


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Sample distinct (`text`, `toxic`) rows, with the number of eligible documents per label in `of_label`.

    Only the sampled texts are shuffled or collected.
    """
    text_hash = xxhash64("text", lit(config.seed))
    docs = select_texts(docs).withColumns(
        {"draw": text_hash, "size": octet_length("text")}
    )
    labelled = docs.drop("text").join(
        labels.select("doc_id", col("toxic").cast("boolean")).dropna(), "doc_id"
    )
    deduplicated = labelled.groupBy("toxic", "draw", "size").agg(
        F.min("doc_id").alias("doc_id")
    )
    class_samples = []
    with cached(
        deduplicated.filter(col("size") <= config.sample_bytes // 16)
    ) as candidates:
        for class_df in (candidates.filter(~col("toxic")), candidates.filter("toxic")):
            ranked = class_df.withColumn(
                "of_label", lit(class_df.count()).cast("bigint")
            ).orderBy("draw")
            ranked = ranked.limit(config.sample_rows).toArrow()
            class_samples.append(
                ranked[
                    : np.searchsorted(
                        np.cumsum(ranked["size"]), config.sample_bytes, "right"
                    )
                ]
            )
    sample_keys = docs.sparkSession.createDataFrame(pa.concat_tables(class_samples))
    sample = docs.join(broadcast(sample_keys), ["doc_id", "draw"]).select(
        "draw", "toxic", "of_label", "text"
    )
    return (
        sample.distinct()
        .toArrow()
        .sort_by([("draw", "ascending"), ("toxic", "ascending")])
    )


def _estimate_word_toxicity(
    sentences: Sentences, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's toxicity score and attribution, the score-weighted number of toxic texts it explains.

    Each iteration attributes every toxic text to its words in proportion to their scores, then updates the scores
    from those attributions.
    """
    vocab_size = len(sentences.vocabulary)
    words_by_text = Ragged(
        sentences.words.values, sentences.words.bounds[sentences.bounds]
    )
    distinct_words = [np.unique(words) for words in words_by_text.rows()]
    clean_counts = np.bincount(
        np.concatenate([distinct_words[row] for row in np.flatnonzero(~is_toxic)]),
        minlength=vocab_size,
    )
    toxic_texts = [distinct_words[row] for row in np.flatnonzero(is_toxic)]
    words = np.concatenate(toxic_texts)
    text_indices = np.repeat(
        np.arange(len(toxic_texts)), [len(row) for row in toxic_texts]
    )
    attributions = toxic_counts = np.bincount(words, minlength=vocab_size)
    smoothed_totals = (
        toxic_counts + 10 * clean_counts * is_toxic.mean() / (1 - is_toxic.mean()) + 5
    )
    word_scores = (toxic_counts / smoothed_totals) ** 3
    for _ in range(_ATTRIBUTION_ITERATIONS):
        attributions = np.bincount(
            words,
            word_scores[words]
            / np.bincount(text_indices, word_scores[words])[text_indices],
            vocab_size,
        )
        word_scores = (
            np.sqrt(attributions / smoothed_totals)
            * (toxic_counts / smoothed_totals) ** 2
        )
    return word_scores, attributions * word_scores


def _select_toxic_sentences(scores: Ragged, is_clean: np.ndarray) -> np.ndarray:
    """Return the indices of sentences in toxic texts that score at least 70% of their text's highest score."""
    max_scores = np.repeat(
        np.maximum.reduceat(scores.values, scores.bounds[:-1]), scores.lengths
    )
    return np.flatnonzero(~is_clean & (scores.values >= 0.7 * max_scores))


def _choose_landmarks(
    sentences: Sentences, is_clean: np.ndarray, attributions: np.ndarray, count: int
) -> pa.Array:
    """Select half the landmarks by highest attribution and half from the clean-text words most confusable with them."""
    top_indices = np.argsort(-attributions, kind="stable")[: count // 2]
    kernel = SubsequenceKernel(sentences.vocabulary.take(top_indices))
    similarity = kernel.combine(
        sentences.vocabulary, np.sqrt(attributions[top_indices]).astype(np.float32)
    )
    clean_words = sentences.words.values[np.repeat(is_clean, sentences.words.lengths)]
    confusability = similarity * np.log1p(
        np.bincount(clean_words, minlength=len(similarity))
    )
    return sentences.vocabulary.take(
        np.union1d(top_indices, np.argsort(-confusability, kind="stable")[: count // 2])
    )


def _generate_obfuscated_words(
    vocabulary: pa.Array, attributions: np.ndarray, count: int, rng: np.random.Generator
) -> pa.Array:
    """Sample words weighted by attribution and obfuscate each by doubling a character or inserting a random one."""
    words = vocabulary.take(
        rng.choice(len(vocabulary), count, p=attributions / attributions.sum())
    ).to_pylist()
    alphabet = sorted(set("".join(words)))
    obfuscated = []
    for word in filter(None, words):
        position = rng.integers(len(word))
        obfuscated.append(
            word[: position + 1]
            + rng.choice([word[position], rng.choice(alphabet)])
            + word[position + 1 :]
        )
    return pa.array(obfuscated, pa.string())


def _fit_svm(
    kernel: SubsequenceKernel,
    toxic_rows: np.ndarray,
    sentences: Sentences,
    clean_indices: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit the SVM to all toxic and clean sentences, using hard negative mining to limit memory use.

    The highest-scoring clean sentences are added until the rest lie beyond the margin, where they have zero loss
    and cannot affect the fit.
    """
    whitening = kernel.whitening()
    features = toxic_rows @ whitening
    num_violations = len(clean_indices)
    while num_violations:
        batch, clean_indices = np.split(
            clean_indices, [min(num_violations, _SENTENCES_PER_STEP)]
        )
        features = np.concatenate(
            [features, _kernel_rows(kernel, sentences, batch) @ whitening]
        )
        signed_labels = np.where(np.arange(len(features)) < len(toxic_rows), 1.0, -1.0)
        weights, bias = support_vector_machine(features, signed_labels, _SVM_COST)
        coefficients = (whitening @ weights).astype(np.float32)
        margins = (
            sentences.sums(kernel.combine(sentences.vocabulary, coefficients)).values[
                clean_indices
            ]
            + bias
        )
        clean_indices = clean_indices[np.argsort(-margins, kind="stable")]
        num_violations = np.count_nonzero(margins > -1)
    return coefficients, bias


def _kernel_rows(
    kernel: SubsequenceKernel, sentences: Sentences, indices: np.ndarray
) -> np.ndarray:
    """Return the kernel matrix between the sentences at `indices` and the landmarks."""
    lengths = sentences.words.lengths[indices]
    positions = ranges(sentences.words.bounds[indices], lengths)
    distinct_words, inverse = np.unique(
        sentences.words.values[positions], return_inverse=True
    )
    word_matrix = kernel.matrix(sentences.vocabulary.take(distinct_words))
    rows = [
        word_matrix[row].sum(axis=0)
        for row in Ragged(inverse, lengths_to_offsets(lengths)).rows()
    ]
    return np.reshape(rows, (len(indices), word_matrix.shape[1]))


def support_vector_machine(
    features: np.ndarray, signed_labels: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit weights and bias under squared hinge loss, using Newton steps on the support vectors (Chapelle, 2007)."""
    features = np.column_stack([features, np.ones(len(features))])
    is_support = np.ones(len(features), bool)
    ridge = np.eye(features.shape[1]) / cost
    for _ in range(50):
        support = features[is_support]
        solution = np.linalg.solve(
            support.T @ support + ridge, support.T @ signed_labels[is_support]
        )
        was_support = is_support
        is_support = signed_labels * (features @ solution) < 1
        if np.array_equal(was_support, is_support):
            break
    return solution[:-1], float(solution[-1])


def _calibration_features(margins: Ragged, bias: float) -> np.ndarray:
    """Return each text's maximum sentence margin, length-normalised toxic sentence density and an intercept term."""
    starts = margins.bounds[:-1]
    values = margins.values + bias
    density = np.add.reduceat(_sigmoid(4 * values) ** 2, starts) / np.sqrt(
        margins.lengths + 5
    )
    return np.column_stack(
        [
            np.maximum.reduceat(values, starts),
            4 * np.sqrt(density),
            np.ones(len(starts)),
        ]
    )


def _logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    coefficients = np.zeros(features.shape[1])
    ridge = 0.3 * np.eye(features.shape[1])
    for _ in range(25):
        probs = _sigmoid(features @ coefficients)
        hessian = features.T * (weights * probs * (1 - probs)) @ features + ridge
        coefficients += np.linalg.solve(
            hessian, features.T @ (weights * (labels - probs)) - ridge @ coefficients
        )
    return coefficients


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
