"""Pipeline that turns raw documents into packed training sequences.

The stages are toxicity filtering, exact deduplication, near-duplicate removal, source mixing and sequence packing.
Each stage consumes the output of the previous one, and all but the last return document rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cinetally.llm.corpus import read_table
from cinetally.llm.exact_dedup import drop_exact_duplicates
from cinetally.llm.jaccard_join import drop_near_duplicates
from cinetally.llm.mixing import (
    compute_document_sizes,
    mix_sources,
    assign_cyclic_weights,
)
from cinetally.llm.packing import pack_documents
from cinetally.llm.queries import toxicity_model
from cinetally.llm.subwords import Vocabulary
from cinetally.llm.toxicity import drop_toxic
from cinetally.workspace import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `data_dir`."""
    return drop_toxic(docs, toxicity_model(spark, data_dir))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the first document in each group."""
    return drop_exact_duplicates(docs)


def without_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix sources with cyclic weights of 1, 2 and 3. Documents may be dropped, repeated or partially sampled."""
    sizes = compute_document_sizes(docs)
    mixed = mix_sources(sizes, assign_cyclic_weights(sizes)).excerpts(docs)
    return mixed.withColumn("n_chars", length("text").cast("bigint"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into sequences of 2,048 token ids, recording the document segments in each."""
    return pack_documents(docs, Vocabulary.load())


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("jaccard_join", without_near_copies),
    ("mixing", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on the documents in `data_dir`, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
