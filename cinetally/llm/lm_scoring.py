"""Score texts by log-likelihood under a self-attention model and a unigram baseline.

Both models train on every token of the training texts. The attention model is trained in rounds by parameter
averaging: each round uses its own random subset of the texts, and all its shards start from the same parameters.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, posexplode, when, zeroifnull

from cinetally.llm.arrays import Ragged, lengths_to_offsets, slice_batches
from cinetally.llm.attention import Architecture, AttentionModel
from cinetally.llm.corpus import (
    group_round_robin,
    select_texts_with_unique_ids,
    hash_bucket,
    stores_result,
)
from cinetally.llm.shingles import word_hashes
from cinetally.llm.subwords import BATCH_BYTES, Vocabulary
from cinetally.llm.tallies import ChunkedCorpus, Entries
from cinetally.workspace import materialize

# Parameters are averaged as fixed-point integers so that the sum does not depend on task order.
_FIXED_POINT_SCALE = 1 << 24
_HASH_SLICE_BYTES = 1 << 17
_SCORE_SLICE_BYTES = 2 << 20
_ENCODED_SCHEMA = "doc_id bigint, held_out boolean, ids binary"
_SCORES_SCHEMA = "doc_id bigint, score double, n_subwords bigint"
_WORD_SUMS_SCHEMA = "doc_id bigint, held_out boolean, n_words bigint, n_known bigint, n_first bigint, log_counts double"


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. `shard_tokens` is the target number of tokens per task between averaging steps."""

    architecture: Architecture = Architecture()
    rounds: int = 4
    shard_tokens: int = 2_000_000
    seed: int = 0


@stores_result
def attention_scores(
    docs: DataFrame,
    held_out: Column,
    vocabulary: Vocabulary,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Return each document's `doc_id`, full-text log10 probability `score`, and `n_subwords` including the end token.

    The model trains on documents that are not `held_out`; if there are none, all subwords are equally likely.
    A null or empty text is just the end token. Rows with a null id are dropped, rows with the same id count as one
    document, and empty input gives empty output. Scores do not depend on how the input is partitioned.
    """
    encoded = _with_holdout_flag(docs, held_out).mapInArrow(
        partial(_encode_batches, vocabulary), _ENCODED_SCHEMA
    )
    round_bucket = hash_bucket(max(config.rounds, 1), "doc_id", lit(config.seed))
    assigned_round = when(col("held_out"), -1).otherwise(round_bucket)
    encoded = materialize(
        encoded.select("doc_id", "ids", assigned_round.alias("round")),
        "subwords",
        "round",
    )
    model, parameters = train_model(
        encoded.where(col("round") >= 0), vocabulary, config
    )
    return encoded.mapInArrow(
        partial(_score_batches, model, parameters, vocabulary.id_type), _SCORES_SCHEMA
    )


def train_model(
    encoded: DataFrame, vocabulary: Vocabulary, config: TrainingConfig
) -> tuple[AttentionModel, np.ndarray]:
    """Train for one epoch on rows of `doc_id`, packed subword `ids` and `round`. Return the model and parameters."""
    id_type = vocabulary.id_type
    vocab_size = len(vocabulary.tokens) + 1
    counts = _sum_vectors(
        encoded.select("ids").mapInArrow(
            partial(_count_ids, vocab_size, id_type), "sums array<bigint>"
        ),
        vocab_size,
    )
    model = AttentionModel(vocabulary.tokens, counts, config.architecture)
    parameters = model.initial_parameters(config.seed)
    for round_index in range(config.rounds):
        shard = hash_bucket(
            max(1, math.ceil(counts.sum() / (config.rounds * config.shard_tokens))),
            "doc_id",
        )
        shards = group_round_robin(
            encoded.where(col("round") == round_index).withColumn("shard", shard),
            "shard",
        )
        train_shard = _make_shard_trainer(
            model, parameters, id_type, config.seed + round_index
        )
        sums = _sum_vectors(
            shards.applyInArrow(train_shard, "sums array<bigint>"), len(parameters) + 1
        )
        if sums[-1]:
            parameters = (sums[:-1] / sums[-1]).astype(np.float32)
    return model, parameters


@stores_result
def word_count_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """Return each document's log10 probability under an add-one smoothed unigram model fit on those not `held_out`.

    Tokens are a text's words, compared as 64-bit hashes after ASCII lowercasing, plus one end token. The result has
    `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens` (total training tokens)
    and `base_score`. Edge cases are handled as in `attention_scores`.
    """
    doc_stats = materialize(
        ChunkedCorpus(_with_holdout_flag(docs, held_out)).tally(
            _read_words, _WORD_SUMS_SCHEMA
        ),
        "word-sums",
    )
    sum_exprs = (zeroifnull(F.sum(name)) for name in ("n_words", "n_first"))
    n_end_tokens, n_words, n_distinct_words = (
        doc_stats.where(~col("held_out")).agg(count("*"), *sum_exprs).first()
    )
    train_tokens = n_words + n_end_tokens
    vocab_size = n_distinct_words + min(n_end_tokens, 1)
    n_tokens = col("n_words") + 1
    return doc_stats.select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (col("n_known") + min(n_end_tokens, 1)).alias("n_known"),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        (
            col("log_counts")
            + math.log10(n_end_tokens + 1)
            - n_tokens * math.log10(train_tokens + vocab_size + 1)
        ).alias("base_score"),
    )


def _with_holdout_flag(docs: DataFrame, held_out: Column) -> DataFrame:
    return select_texts_with_unique_ids(
        docs, held_out.eqNullSafe(True).alias("held_out")
    )


def _read_words(chunk: pa.RecordBatch) -> tuple[Entries, Callable]:
    """Return one entry per distinct word and a callback that computes per-document statistics.

    Each word is attributed to the first training document containing it, so `n_first` sums to the vocabulary size.
    """
    chunk = chunk.sort_by("held_out")
    parts = [
        word_hashes(batch["text"])
        for batch in slice_batches([chunk], _HASH_SLICE_BYTES)
    ]
    hashes = np.concatenate([part.values for part in parts]).view(np.int64)
    # Most words are duplicates, so start with a small hash table and let it grow as needed.
    codes, keys = pd.factorize(hashes, size_hint=len(hashes) // 4)
    offsets = lengths_to_offsets(np.concatenate([part.lengths for part in parts]))
    held_out = chunk["held_out"].to_numpy(zero_copy_only=False)
    counts = np.bincount(
        codes[: offsets[np.count_nonzero(~held_out)]], minlength=len(keys)
    )
    # Codes are assigned in order of first appearance, so each document introduces a contiguous range of them.
    code_offsets = np.maximum.accumulate(np.append(-1, codes))[offsets] + 1
    first_doc_ids = np.where(
        held_out, np.iinfo(np.int64).max, chunk["doc_id"].to_numpy()
    ).repeat(np.diff(code_offsets))

    def compute_doc_stats(totals: Entries) -> pa.Table:
        log_counts = list(
            Ragged(np.log10(totals.count + 1.0).take(codes), offsets).rows()
        )
        columns = {
            "n_words": np.diff(offsets),
            "n_known": [np.count_nonzero(row) for row in log_counts],
            "n_first": np.diff(
                lengths_to_offsets((totals.doc_id == first_doc_ids) & (counts > 0))[
                    code_offsets
                ]
            ),
            "log_counts": [row.sum() for row in log_counts],
        }
        return pa.table({"doc_id": chunk["doc_id"], "held_out": held_out} | columns)

    return Entries(keys, counts, first_doc_ids, np.zeros_like(keys)), compute_doc_stats


def _encode_batches(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, BATCH_BYTES):
        yield batch.drop_columns("text").append_column(
            "ids", vocabulary.encode(batch["text"]).to_binary()
        )


def _count_ids(
    size: int, id_type: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(size, np.int64)
    for batch in slice_batches(batches, _SCORE_SLICE_BYTES, "ids"):
        counts += np.bincount(
            Ragged.of_bytes(batch["ids"], id_type).values, minlength=size
        )
        counts[-1] += len(batch)
    if counts.any():
        yield pa.record_batch({"sums": [counts]})


def _make_shard_trainer(
    model: AttentionModel, parameters: np.ndarray, id_type: str, seed: int
) -> Callable:
    """Return a function that trains on one shard.

    It outputs the trained parameters followed by a 1, all in fixed point, so a single sum yields the mean over shards.
    """

    def train_shard(shard: pa.Table) -> pa.Table:
        trained_parameters = model.trained(
            parameters, Ragged.of_bytes(shard.sort_by("doc_id")["ids"], id_type), seed
        )
        return pa.table(
            {
                "sums": [
                    np.rint(
                        np.append(trained_parameters, 1.0) * _FIXED_POINT_SCALE
                    ).astype(np.int64)
                ]
            }
        )

    return train_shard


def _sum_vectors(vectors: DataFrame, size: int) -> np.ndarray:
    """Sum the arrays in `sums` element-wise on the executors and collect the result."""
    element_sums = (
        vectors.select(posexplode("sums"))
        .groupBy("pos")
        .agg(F.sum("col").alias("total"))
        .toArrow()
    )
    totals = np.zeros(size, np.int64)
    totals[element_sums["pos"].to_numpy()] = element_sums["total"].to_numpy()
    return totals


def _score_batches(
    model: AttentionModel,
    parameters: np.ndarray,
    id_type: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SCORE_SLICE_BYTES, "ids"):
        ids = Ragged.of_bytes(batch["ids"], id_type)
        scores = model.log10_probabilities(parameters, ids)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "score": scores, "n_subwords": ids.lengths + 1}
        )
