"""64-bit hashes of words and shingles (word n-grams). Hashing is case-insensitive for ASCII letters only."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from cinetally.llm.arrays import Ragged, lengths_to_offsets, ranges, splitmix64

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_BLOCK_BYTES = 8


def word_starts(texts: Ragged) -> Ragged:
    """Return the start offset of each word in the shared byte buffer, grouped by text."""
    in_word = _is_word_byte(texts.values)
    follows_space = np.append(True, ~in_word)
    follows_space[texts.bounds] = True
    starts = np.flatnonzero(in_word & follows_space[:-1])
    return Ragged(starts, np.searchsorted(starts, texts.bounds))


def word_hashes(texts: pa.Array) -> Ragged:
    """Hash the words of each text. Words of up to 16 bytes use a vectorised hash of their first and last 8 bytes."""
    padding = pa.scalar(" " * _BLOCK_BYTES, texts.type)
    data, bounds = Ragged.of_bytes(
        pc.binary_join_element_wise(padding, padding, pc.ascii_lower(texts))
    )
    in_word = _is_word_byte(data)
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, stops = edges[::2], edges[1::2]
    lengths = (stops - starts).astype(np.uint64)

    blocks = np.ndarray(len(data) - _BLOCK_BYTES + 1, "<u8", data, strides=1)
    head = blocks[starts] << (8 * (_BLOCK_BYTES - np.minimum(lengths, _BLOCK_BYTES)))
    tail = blocks[stops - _BLOCK_BYTES] * (lengths > _BLOCK_BYTES)
    hashes = splitmix64((splitmix64(head) + lengths * _HASH_MULTIPLIER) ^ tail)
    long_indices = np.flatnonzero(lengths > 2 * _BLOCK_BYTES)
    view = memoryview(data)
    hashes[long_indices] = [
        xxh3_64_intdigest(view[a:b])
        for a, b in zip(starts[long_indices].tolist(), stops[long_indices].tolist())
    ]
    return Ragged(hashes, np.searchsorted(starts, bounds))


def shingle_hashes(texts: pa.Array, width: int) -> Ragged:
    """Hash every `width`-word shingle of each text, in order.

    A text with fewer than `width` words yields one shingle. A text with no words yields none.
    """
    words = word_hashes(texts)
    counts = np.where(words.lengths > 0, np.maximum(words.lengths - width + 1, 1), 0)
    # Zero-pad between texts so that a short text's single shingle cannot include words from the next text.
    starts = words.bounds[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(words.values) + width * (len(texts) + 1), np.uint64)
    padded[ranges(starts, words.lengths)] = words.values
    hashes = padded[:-width].copy()
    for step in range(1, width):
        hashes *= _HASH_MULTIPLIER
        hashes += padded[step : step - width]
    return Ragged(
        splitmix64(hashes[ranges(starts, counts)]), lengths_to_offsets(counts)
    )


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the distinct shingle hashes of each text in ascending order."""
    shingles = shingle_hashes(texts, width)
    for row in shingles.rows():
        row.sort()
    is_first = np.ones(len(shingles.values) + 1, bool)
    is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.bounds] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return Ragged(
        shingles.values[unique_indices],
        np.searchsorted(unique_indices, shingles.bounds),
    )


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))
