"""Pack tokenised documents into training sequences by first-fit decreasing, in random groups of bounded size."""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, inline, lit
from xxhash import xxh3_64_intdigest

from cinetally.llm.arrays import Ragged, lengths_to_offsets, ranges, slice_batches
from cinetally.llm.corpus import (
    group_round_robin,
    hash_bucket,
    count_text_bytes,
    select_texts,
)
from cinetally.llm.subwords import BATCH_BYTES, Vocabulary

_ID_BYTES = 4
_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, draw bigint"
_SEQUENCES_SCHEMA = """sequence_id bigint, n_tokens bigint, ids binary,
    pieces array<struct<doc_id bigint, start bigint, length bigint, doc_tokens bigint, offset bigint>>"""


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    `group_bytes` is the amount of text packed together. Larger groups reduce padding but use more memory per task.
    """

    length: int = 2048
    end_id: int = 1
    padding_id: int = 0
    group_bytes: int = 8 << 20
    seed: int = 0


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per packed sequence: a unique `sequence_id`, `n_tokens`, `ids` (little-endian uint32), `pieces`.

    Each document is encoded as its subword ids plus the end id, and is split only if it exceeds the sequence length.
    A piece covers `length` ids from `start` in a document of `doc_tokens` ids, and sits at `offset` in the sequence.
    Sequences are padded to the full length unless their unpadded length is a power of two.

    Every row is packed, including duplicates and rows with a null id. A null or empty text is encoded as just the
    end id. Pieces of equal length are ordered by document id. Empty input gives no sequences.
    """
    docs = select_texts(docs)
    n_groups = max(1, math.ceil(count_text_bytes(docs) / packing.group_bytes))
    pieces = docs.mapInArrow(partial(_cut, vocabulary, packing), _PIECES_SCHEMA)
    grouped = pieces.withColumn(
        "group", hash_bucket(n_groups, "doc_id", "start", "draw", lit(packing.seed))
    )
    id_type = vocabulary.id_type
    return group_round_robin(grouped, "group").applyInArrow(
        lambda group: _pack_group(group, id_type, packing), _SEQUENCES_SCHEMA
    )


def build_piece_manifest(sequences: DataFrame) -> DataFrame:
    """Return one row per packed piece, with the CRC-32 checksum of its slice of the sequence's ids."""
    piece_ids = col("ids").substr(
        col("offset") * _ID_BYTES + 1, col("length") * _ID_BYTES
    )
    return sequences.select("sequence_id", "ids", inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        crc32(piece_ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def first_fit(sizes: Sequence[int], capacity: int) -> list[int]:
    """Assign each item, in order, to the first bin with enough free space, and return the bin indices.

    The bins are the leaves of a tournament tree in which each node stores the maximum free space in its subtree.
    """
    n_leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    bins = []
    for size in sizes:
        node = 1
        while node < n_leaves:
            node = 2 * node if free_space[2 * node] >= size else 2 * node + 1
        bins.append(node - n_leaves)
        free_space[node] -= size
        while node > 1:
            node //= 2
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins


def _cut(
    vocabulary: Vocabulary, packing: PackingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    seen = Counter()
    for batch in slice_batches(batches, BATCH_BYTES):
        subwords = vocabulary.encode(batch["text"])
        ids = np.insert(subwords.values, subwords.bounds[1:], packing.end_id)
        doc_tokens = subwords.lengths + 1
        piece_counts = -(-doc_tokens // packing.length)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        starts = ranges(0, piece_counts) * packing.length
        lengths = np.minimum(doc_tokens[doc_indices] - starts, packing.length)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "ids": Ragged(ids, lengths_to_offsets(lengths)).to_binary(),
                "draw": np.fromiter(
                    _generate_shuffle_keys(batch["doc_id"], subwords, seen), np.uint64
                ).view(np.int64)[doc_indices],
            }
        )


def _generate_shuffle_keys(
    doc_ids: pa.Array, subwords: Ragged, seen: Counter
) -> Iterator[int]:
    """Yield a hash of each row's token ids. Duplicate rows are salted to avoid skewing a single group.

    The salt is the occurrence number among identical rows only, so a retried task sends the same pieces to the same
    groups even if its rows arrive in a different order.
    """
    for doc_id, ids in zip(doc_ids.to_pylist(), subwords.rows()):
        content_hash = xxh3_64_intdigest(ids)
        salt = seen[doc_id, content_hash]
        seen[doc_id, content_hash] += 1
        yield xxh3_64_intdigest(ids, salt) if salt else content_hash


def _pack_group(pieces: pa.Table, id_type: str, packing: PackingConfig) -> pa.Table:
    pieces = pieces.sort_by(
        [
            ("length", "descending"),
            *((tiebreaker, "ascending") for tiebreaker in ("doc_id", "start", "ids")),
        ]
    )
    bins = np.array(first_fit(pieces["length"].to_pylist(), packing.length))
    pieces = pieces.take(np.argsort(bins, kind="stable"))
    bins = np.sort(bins)

    ids = Ragged.of_bytes(pieces["ids"], id_type)
    bin_offsets = lengths_to_offsets(np.bincount(bins))
    sequences = Ragged(ids.values, ids.bounds[bin_offsets])
    token_offsets = ids.bounds[:-1] - sequences.bounds[bins]
    piece_metadata = pieces.drop_columns(["ids", "draw", "group"]).append_column(
        "offset", pa.array(token_offsets)
    )
    return pa.table(
        {
            "sequence_id": (pieces["group"][0].as_py() << 32) + np.arange(bins[-1] + 1),
            "n_tokens": sequences.lengths,
            "ids": _pad_sequences(sequences, packing).to_binary(),
            "pieces": pa.ListArray.from_arrays(
                bin_offsets, piece_metadata.to_struct_array().combine_chunks()
            ),
        }
    )


def _pad_sequences(sequences: Ragged, packing: PackingConfig) -> Ragged:
    is_power_of_two = np.bitwise_count(sequences.lengths) == 1
    offsets = lengths_to_offsets(
        np.where(is_power_of_two, sequences.lengths, packing.length)
    )
    padded = Ragged(np.full(offsets[-1], packing.padding_id, f"<u{_ID_BYTES}"), offsets)
    for padded_row, ids in zip(padded.rows(), sequences.rows()):
        padded_row[: len(ids)] = ids
    return padded
