"""Queries that run each operator with its production settings on a directory of Parquet tables.

The directory contains `documents` (doc_id, text, lang, source, n_chars) and `labels` (doc_id, toxic). Queries that
train a model exclude one fold of the documents from training and flag it as `held_out` for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower

from cinetally.llm.corpus import read_table
from cinetally.llm.exact_dedup import find_exact_duplicates
from cinetally.llm.jaccard_join import similarity_classes
from cinetally.llm.language_id import identify_languages, train_profiles
from cinetally.llm.lm_scoring import attention_scores, word_count_scores
from cinetally.llm.mixing import (
    compute_document_sizes,
    mix_sources,
    assign_cyclic_weights,
)
from cinetally.llm.packing import pack_documents, build_piece_manifest
from cinetally.llm.passages import find_repeated_passages
from cinetally.llm.subwords import Vocabulary
from cinetally.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    train_toxicity_model,
    score_toxicity,
)

_TOXICITY_FOLD = (4, 2)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its canonical copy and the SHA-256 of its whitespace-normalized text."""
    duplicates = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return duplicates.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under word-count and self-attention models trained on 6 of 7 folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _holdout_flag(folds=7, fold=2)
    return word_count_scores(docs, held_out).join(
        attention_scores(docs, held_out, Vocabulary.load()), "doc_id"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on 4 of 5 folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _holdout_flag(folds=5, fold=0)
    languages = identify_languages(docs, train_profiles(docs.filter(~held_out)))
    return languages.select("doc_id", held_out, "lang_pred", "score")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on 3 of 4 folds of the labelled documents."""
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~_holdout_flag(*_TOXICITY_FOLD))
        .select("doc_id", "toxic")
    )
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    scores = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", _holdout_flag(*_TOXICITY_FOLD), "score", predicted)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words that are exact or near duplicates of text in an earlier document."""
    return find_repeated_passages(read_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using 80% Jaccard similarity on five-word shingles."""
    return similarity_classes(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document piece."""
    return build_piece_manifest(
        pack_documents(read_table(spark, data_dir, "documents"), Vocabulary.load())
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix whose source weights cycle through 1, 2 and 3."""
    sizes = compute_document_sizes(read_table(spark, data_dir, "documents"))
    return mix_sources(sizes, assign_cyclic_weights(sizes)).usage()


def _holdout_flag(folds: int, fold: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold).alias("held_out")
    )
