"""The gap-weighted subsequence kernel (Lodhi et al., 2002) between words and a fixed set of landmark words.

Similarity is based on shared three-character subsequences, which need not be contiguous. An occurrence's weight
decays with each skipped character, and word boundaries count as characters. The kernel is normalised and then
raised to a power, so that a word scores high against its variants and near zero against most other words.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cinetally.llm.arrays import lengths_to_offsets

_SUBSEQUENCE_LENGTH = 3
_MAX_SKIPPED = 2
_SLOT_BITS = 20
_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_BLOCK_WORDS = 256


class SubsequenceKernel:
    """String kernel that hashes subsequences into slots. `_weights` has a row per used slot and a column per landmark."""

    def __init__(self, landmarks: pa.Array, decay: float = 0.7, power: int = 3) -> None:
        self.landmarks = landmarks
        self.decay = decay
        self.power = power
        blocks = list(self._subsequences(landmarks))
        used_slots = np.unique(
            np.concatenate(
                [np.empty(0, np.uint32), *(slots.ravel() for _, slots, _ in blocks)]
            )
        )
        self._rows = np.zeros(1 << _SLOT_BITS, np.min_scalar_type(len(used_slots)))
        self._rows[used_slots] = np.arange(1, len(used_slots) + 1)
        self._weights = np.zeros((len(used_slots) + 1, len(landmarks)), np.float32)
        for columns, slots, weights in blocks:
            np.add.at(
                self._weights,
                (self._rows[slots], columns[:, None]),
                weights / _norms(slots, weights)[:, None],
            )

    def matrix(self, words: pa.Array) -> np.ndarray:
        """Return the word-by-landmark kernel matrix. Empty words get a row of zeros."""
        values = np.zeros((len(words), len(self.landmarks)), np.float32)
        for rows, block in self._blocks(words):
            values[rows] = block
        return values

    def combine(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Compute `matrix(words) @ coefficients` block by block to limit memory use."""
        sums = np.zeros(len(words), np.float32)
        for rows, block in self._blocks(words):
            sums[rows] = block @ coefficients
        return sums

    def whitening(self) -> np.ndarray:
        """Return the Nystroem map from rows of `matrix` to features whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.matrix(self.landmarks).astype(np.float64)
        )
        return eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )

    def _blocks(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rows, slots, weights in self._subsequences(words):
            cosines = np.empty((len(rows), len(self.landmarks)), np.float32)
            # Use small batches of words so that the weight rows they look up stay in the CPU cache.
            weight_rows = self._rows[slots]
            batch_size = max(1, 512 // len(weights))
            for start in range(0, len(rows), batch_size):
                batch = slice(start, start + batch_size)
                np.matmul(
                    weights,
                    self._weights.take(weight_rows[batch], axis=0),
                    out=cosines[batch],
                )
            cosines /= _norms(slots, weights)[:, None]
            yield rows, np.prod([cosines] * self.power, axis=0)

    def _subsequences(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (word indices, subsequence hash slots, gap weights) for each block of equal-length words."""
        lengths = pc.utf8_length(words).to_numpy()
        padded = " " + " ".join(words.to_pylist()) + " "
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        starts = lengths_to_offsets(lengths + 1)
        for length in np.unique(lengths[lengths > 0]):
            positions = np.array(
                list(combinations(range(length + 2), _SUBSEQUENCE_LENGTH))
            )
            skipped = positions[:, -1] - positions[:, 0] + 1 - _SUBSEQUENCE_LENGTH
            positions, weights = (
                positions[skipped <= _MAX_SKIPPED],
                self.decay ** skipped[skipped <= _MAX_SKIPPED],
            )
            word_indices = np.flatnonzero(lengths == length)
            for rows in np.split(
                word_indices, range(_BLOCK_WORDS, len(word_indices), _BLOCK_WORDS)
            ):
                block = code_points[starts[rows, None] + np.arange(length + 2)]
                hashes = sum(
                    (block * factor)[:, column]
                    for factor, column in zip(_HASH_MULTIPLIERS, positions.T)
                )
                yield rows, hashes >> (32 - _SLOT_BITS), weights.astype(np.float32)


def _norms(slots: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each word's feature vector, summing the weights of repeated subsequences first."""
    sorted_keys = np.sort(slots << 8 | np.arange(len(weights), dtype=np.uint32), axis=1)
    is_run_start = np.ones(slots.shape, bool)
    is_run_start[:, 1:] = (sorted_keys[:, 1:] ^ sorted_keys[:, :-1]) > 0xFF
    run_starts = np.flatnonzero(is_run_start)
    totals = np.diff(
        np.cumsum(weights.take(sorted_keys & 0xFF), dtype=np.float64)[
            np.append(run_starts[1:], 0) - 1
        ],
        prepend=0,
    )
    return np.sqrt(np.bincount(run_starts // len(weights), totals**2)).astype(
        np.float32
    )
