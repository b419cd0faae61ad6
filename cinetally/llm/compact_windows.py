"""MinHash signatures for all passages of a text, without hashing each passage (Feng and Deng, 2021).

In the Cartesian tree of a text's token hashes, the minimum is the root and the intervals on either side are its
subtrees. A node and its interval form a *compact window*: every passage within the interval that contains the node
has the node's hash as its MinHash. Only intervals at least one passage long matter, about two per passage length.
Their nodes are the tokens with the minimum hash in some passage, so a rolling minimum finds them all at once.
"""

from functools import lru_cache
from typing import NamedTuple

import numpy as np

from cinetally.llm.arrays import Ragged, ranges, splitmix64

# A rank packs a token's hash (high bits) and position (low bits), so the minimum also gives the argmin. Positions
# are permuted by an odd multiplier, which keeps the tree shallow when a text repeats a single token.
_POSITION_BITS = 31
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_SHUFFLE_MULTIPLIER = 0x4F1BBCDD
_SHUFFLE_INVERSE = pow(_SHUFFLE_MULTIPLIER, -1, 1 << _POSITION_BITS)


class MinHashWindows(NamedTuple):
    """Passages starting from `first` through `last` share a `signature` and all contain the token at `pivot`."""

    signature: np.ndarray
    first: np.ndarray
    last: np.ndarray
    pivot: np.ndarray


def compact_windows(
    tokens: Ragged, passage_length: int, hash_index: int
) -> MinHashWindows:
    """Return ordered MinHash windows for all passages of `passage_length` tokens. Positions are global across texts."""
    multiplier = splitmix64(np.array([hash_index + 1], np.uint64)) | 1
    ranks = tokens.values * multiplier
    ranks &= ~np.uint64(_POSITION_MASK)
    ranks |= _shuffled_positions(len(ranks))
    min_ranks = _rolling_min(ranks, passage_length)

    # A window ends where the minimum changes or where a passage would cross into the next text.
    has_passage = tokens.lengths >= passage_length
    starts = tokens.bounds[:-1][has_passage]
    stops = tokens.bounds[1:][has_passage] - passage_length + 1
    is_boundary = np.zeros(len(min_ranks) + 1, bool)
    np.not_equal(min_ranks[1:], min_ranks[:-1], out=is_boundary[1:-1])
    is_boundary[starts] = is_boundary[stops] = True
    boundaries = np.flatnonzero(is_boundary)
    start_indices, stop_indices = np.searchsorted(boundaries, [starts, stops])
    window_indices = ranges(start_indices, stop_indices - start_indices)
    first = boundaries[window_indices]
    pivots = (min_ranks[first] * _SHUFFLE_INVERSE & _POSITION_MASK).view(np.int64)
    return MinHashWindows(
        tokens.values[pivots], first, boundaries[window_indices + 1] - 1, pivots
    )


@lru_cache(maxsize=1)
def _shuffled_positions(count: int) -> np.ndarray:
    return (
        np.arange(0, count * _SHUFFLE_MULTIPLIER, _SHUFFLE_MULTIPLIER, dtype=np.uint64)
        & _POSITION_MASK
    )


def _rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window. Each pass doubles the window until it reaches `window_size`."""
    current_size = 1
    while step := min(current_size, window_size - current_size):
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def band_windows(
    tokens: Ragged, passage_length: int, band: int, hashes: int
) -> MinHashWindows:
    """Group passages that share every MinHash in an LSH band, using an interval join of the per-hash windows."""
    by_hash = [
        compact_windows(tokens, passage_length, band * hashes + i)
        for i in range(hashes)
    ]
    # Sweep over all window starts, tagged by hash index, with a running count of the windows started per hash.
    tag_bits = hashes.bit_length()
    tagged_starts = np.sort(
        np.concatenate(
            [windows.first << tag_bits | i for i, windows in enumerate(by_hash)]
        )
    )
    starts = tagged_starts >> tag_bits
    hash_indices = tagged_starts & ((1 << tag_bits) - 1)
    run_ends = np.flatnonzero(np.diff(starts, append=-1) != 0)
    first = starts[run_ends]
    active_indices = [(hash_indices == i).cumsum()[run_ends] - 1 for i in range(hashes)]
    signature = np.full(len(first), band, np.uint64)
    for windows, indices in zip(by_hash, active_indices):
        signature = splitmix64(signature + windows.signature[indices])
    last = np.min(
        [windows.last[indices] for windows, indices in zip(by_hash, active_indices)],
        axis=0,
    )
    return MinHashWindows(signature, first, last, by_hash[0].pivot[active_indices[0]])
