"""Annotate each occurrence of a key, such as a word or shingle, with its corpus-wide count and first occurrence.

A row-based version would need an aggregation and a join over one row per word in the corpus. Instead, documents
are hash-partitioned into *chunks* and keys into the same number of *buckets*. Each chunk pre-aggregates its keys
and sends one packed row to each bucket, which merges the partial counts and returns one packed row to each chunk.
This limits skew: even a hot key reaches its bucket only once per chunk, and no task holds more than one chunk or
bucket at a time.
"""

import math
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from cinetally.llm.arrays import lengths_to_offsets
from cinetally.llm.corpus import group_round_robin, hash_bucket, count_text_bytes
from cinetally.session import task_count

CHUNK_BYTES = 4 << 20

_PACKED_ENTRIES_SCHEMA = "sender int, receiver int, size bigint, key binary, count binary, doc_id binary, position binary"


class Entries(NamedTuple):
    """Keys with their counts and locations, stored as parallel arrays of 64-bit integers."""

    key: np.ndarray
    count: np.ndarray
    doc_id: np.ndarray
    position: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Entries":
        return Entries(*(column[rows] for column in self))


# Maps a chunk to its entries, ordered by (doc_id, position), and a callback that builds the result from their totals.
ChunkReader = Callable[[pa.RecordBatch], tuple[Entries, Callable[[Entries], pa.Table]]]


class ChunkedCorpus:
    """Documents with unique ids, partitioned into chunks of bounded size. `size` is the total text size in bytes."""

    def __init__(self, docs: DataFrame) -> None:
        num_tasks = task_count(docs.sparkSession)
        self.size = count_text_bytes(docs)
        self._count = num_tasks * max(
            1, math.ceil(self.size / (num_tasks * CHUNK_BYTES))
        )
        self._chunks = group_round_robin(
            docs.withColumn("chunk", hash_bucket(self._count, "doc_id")), "chunk"
        )

    def tally(
        self, read_chunk: ChunkReader, schema: str, min_count: int = 1
    ) -> DataFrame:
        """Aggregate keys across the corpus and build each chunk's result from the totals.

        `read_chunk` receives each chunk twice, sorted by `doc_id`: once to count keys and once to build the result.
        An entry's totals are its key's summed count and first occurrence in the corpus. Keys whose total count is
        below `min_count` get no response, so their entries keep their original values.
        """
        num_buckets = self._count

        def request_totals(chunk: pa.Table) -> pa.Table:
            entries, _ = read_chunk(_sort_by_doc_id(chunk))
            return _build_requests(entries, chunk["chunk"][0].as_py(), num_buckets)

        def apply_totals(chunk: pa.Table, responses: pa.Table) -> pa.Table:
            entries, build_result = read_chunk(_sort_by_doc_id(chunk))
            return build_result(_lookup_totals(entries, responses))

        requests = self._chunks.applyInArrow(request_totals, _PACKED_ENTRIES_SCHEMA)
        responses = group_round_robin(requests, "receiver").applyInArrow(
            lambda bucket: _build_responses(bucket, min_count), _PACKED_ENTRIES_SCHEMA
        )
        return self._chunks.cogroup(
            group_round_robin(responses, "receiver")
        ).applyInArrow(apply_totals, schema)


def _sort_by_doc_id(chunk: pa.Table) -> pa.RecordBatch:
    return chunk.sort_by("doc_id").combine_chunks().to_batches()[0]


def _build_requests(entries: Entries, chunk_id: int, num_buckets: int) -> pa.Table:
    codes, _ = pd.factorize(entries.key)
    first_indices = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
    aggregated = entries.take(first_indices)._replace(
        count=_reduce_by_key(np.add, 0, codes, entries.count)
    )
    return _pack_entries(aggregated, chunk_id, aggregated.key % num_buckets)


def _build_responses(requests: pa.Table, min_count: int) -> pa.Table:
    entries, chunk_ids = _unpack_entries(requests)
    codes, _ = pd.factorize(entries.key)
    counts = _reduce_by_key(np.add, 0, codes, entries.count)[codes]
    frequent_indices = np.flatnonzero(counts >= min_count)
    entries = entries.take(frequent_indices)
    codes = codes[frequent_indices]
    int64_max = np.iinfo(np.int64).max
    doc_ids = _reduce_by_key(np.minimum, int64_max, codes, entries.doc_id)[codes]
    positions = _reduce_by_key(
        np.minimum,
        int64_max,
        codes,
        np.where(entries.doc_id == doc_ids, entries.position, int64_max),
    )[codes]
    totals = Entries(entries.key, counts[frequent_indices], doc_ids, positions)
    return _pack_entries(
        totals, requests["receiver"][0].as_py(), chunk_ids[frequent_indices]
    )


def _lookup_totals(entries: Entries, responses: pa.Table) -> Entries:
    lookup, _ = _unpack_entries(responses)
    rows = pd.Index(lookup.key).get_indexer(entries.key)
    matched = np.flatnonzero(rows >= 0)
    totals = Entries(entries.key, *(column.copy() for column in entries[1:]))
    rows = rows[matched]
    for column, lookup_column in zip(totals[1:], lookup[1:]):
        column[matched] = lookup_column[rows]
    return totals


def _reduce_by_key(
    ufunc: np.ufunc, identity: int, codes: np.ndarray, values: np.ndarray
) -> np.ndarray:
    results = np.full(codes.max(initial=-1) + 1, identity)
    ufunc.at(results, codes, values)
    return results


def _pack_entries(entries: Entries, sender: int, receivers: np.ndarray) -> pa.Table:
    """Serialise entries into one row per receiver.

    Document ids are delta-encoded. Each column is stored as compressed byte planes, omitting all-zero high planes.
    """
    sizes = np.bincount(receivers)
    entries = entries.take(
        np.argsort(receivers.astype(np.min_scalar_type(len(sizes))), kind="stable")
    )
    distinct_receivers = np.flatnonzero(sizes)
    bounds = lengths_to_offsets(sizes[distinct_receivers])
    deltas = np.diff(entries.doc_id, prepend=0)
    deltas[bounds[:-1]] = entries.doc_id[bounds[:-1]]
    compress = zstandard.ZstdCompressor(level=1).compress
    spans = list(pairwise(bounds.tolist()))

    def pack_column(column: np.ndarray) -> pa.Array:
        width = math.ceil(
            int(np.bitwise_or.reduce(column.view(np.uint64))).bit_length() / 8
        )
        planes = column.view(np.uint8).reshape(-1, 8).T[:width].copy()
        return pa.array(
            [compress(planes[:, start:stop].copy()) for start, stop in spans],
            pa.binary(),
        )

    headers = {
        "sender": np.full(len(distinct_receivers), sender, np.int32),
        "receiver": distinct_receivers.astype(np.int32),
    }
    columns = {
        name: pack_column(column)
        for name, column in entries._replace(doc_id=deltas)._asdict().items()
    }
    return pa.table(headers | {"size": sizes[distinct_receivers]} | columns)


def _unpack_entries(packed: pa.Table) -> tuple[Entries, np.ndarray]:
    """Deserialise packed rows, returning the entries and the sender of each entry."""
    sizes = packed["size"].to_numpy()
    decompress = zstandard.ZstdDecompressor().decompress
    bounds = lengths_to_offsets(sizes)

    def unpack_column(name: str) -> np.ndarray:
        planes = np.zeros((8, bounds[-1]), np.uint8)
        max_width = 0
        for value, (start, stop) in zip(
            packed[name].to_pylist(), pairwise(bounds.tolist())
        ):
            block = np.frombuffer(decompress(value), np.uint8).reshape(-1, stop - start)
            planes[: len(block), start:stop], max_width = block, max(
                max_width, len(block)
            )
        column = np.zeros(bounds[-1], np.int64)
        for byte in range(max_width):
            column.view(np.uint8)[byte::8] = planes[byte]
        return column

    entries = Entries(*map(unpack_column, Entries._fields))
    prefix_sums = lengths_to_offsets(entries.doc_id)
    doc_ids = prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], sizes)
    return entries._replace(doc_id=doc_ids), np.repeat(
        packed["sender"].to_numpy(), sizes
    )
