"""Exact deduplication in three stages, so that no single task receives every copy of a text.

Texts are deduplicated within each input batch, then by digest and salt, and finally by digest across salts.
Every stage also groups by the full text, so the digest only affects partitioning and collisions are harmless.
"""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, row_number, size, struct, when

from cinetally.llm.arrays import slice_batches
from cinetally.llm.corpus import (
    deduplicate_by_id,
    hash_bucket,
    stores_result,
    select_texts,
)
from cinetally.operators.joins import join_lookup
from cinetally.session import task_count

_LOCAL_BYTES = 8 << 20
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def sha256(content: bytes) -> bytes:
    return hashlib.sha256(content).digest()


def find_exact_duplicates(
    docs: DataFrame, digest: Callable[[bytes], bytes] = sha256
) -> DataFrame:
    """Return each row's `doc_id`, its duplicate group's `keep_id` and `group_size`, a `kept` flag and the `digest`.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated as empty.
    Exactly one row per group is kept, the one with the smallest id. Repeated rows count as ordinary duplicates.
    Rows with a null id are dropped, and empty input produces empty output.
    """
    rows = select_texts(docs).filter(col("doc_id").isNotNull())
    batch_groups = rows.mapInArrow(
        partial(_deduplicate_batches, digest),
        "digest binary, content binary, ids array<bigint>",
    )
    salted_groups = _deduplicate_within_salts(
        batch_groups.withColumn("first_id", col("ids")[0])
    )
    members = _merge_across_salts(salted_groups).select(
        "*", posexplode("ids").alias("place", "doc_id")
    )
    is_canonical = (
        col("won_salt")
        & (col("place") == 0)
        & (col("doc_id") == col("outcome.keep_id"))
    )
    return members.select(
        "doc_id",
        "outcome.keep_id",
        "outcome.group_size",
        is_canonical.alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, with all columns. Rows sharing an id count as one document."""
    docs = deduplicate_by_id(docs)
    return join_lookup(docs, _copy_ids(docs), ["doc_id"], "left_anti").select(docs["*"])


@stores_result
def _copy_ids(docs: DataFrame) -> DataFrame:
    return find_exact_duplicates(docs).filter(~col("kept")).select("doc_id")


def _deduplicate_batches(
    digest: Callable[[bytes], bytes], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per distinct text in each batch. Compression preserves equality and halves both shuffles."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in slice_batches(batches, _LOCAL_BYTES):
        ids_by_text = defaultdict(list)
        for doc_id, text in zip(
            batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()
        ):
            ids_by_text[_normalize_whitespace(text)].append(doc_id)
        yield pa.record_batch(
            {
                "digest": [digest(text) for text in ids_by_text],
                "content": [compress(text) for text in ids_by_text],
                "ids": [sorted(ids) for ids in ids_by_text.values()],
            }
        )


def _normalize_whitespace(text: bytes) -> bytes:
    text = text.translate(_WHITESPACE_TO_SPACE)
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text


def _deduplicate_within_salts(batch_groups: DataFrame) -> DataFrame:
    """Flag one representative row per text and salt, and set `content` to null on the others."""
    salted = batch_groups.withColumn(
        "salt", hash_bucket(task_count(batch_groups.sparkSession), "first_id")
    )
    ordered_window = Window.partitionBy("digest", "salt", "content").orderBy("first_id")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = salted.withColumns(
        {
            "won_salt": row_number().over(ordered_window) == 1,
            "salt_winner": F.min("first_id").over(full_window),
            "salt_size": F.sum(size("ids")).over(full_window),
        }
    )
    return ranked.withColumn("content", when(col("won_salt"), col("content")))


def _merge_across_salts(rows: DataFrame) -> DataFrame:
    """Aggregate each text's per-salt representatives into `outcome` and propagate it to the rows they represent."""
    rows = rows.withColumn("waiting_at", when(~col("won_salt"), col("salt")))
    window = Window.partitionBy("digest", "waiting_at", "content")
    summary = struct(
        F.min("first_id").over(window).alias("keep_id"),
        F.sum("salt_size").over(window).alias("group_size"),
    )
    merged = rows.withColumn("outcome", when(col("won_salt"), summary)).drop("content")
    return merged.withColumn(
        "outcome", F.max("outcome").over(Window.partitionBy("salt_winner", "digest"))
    )
