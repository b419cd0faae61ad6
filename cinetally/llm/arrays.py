"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Ragged(NamedTuple):
    """Variable-length rows stored in a flat array: row i is `values[bounds[i] : bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(
        cls, column: pa.Array | pa.ChunkedArray, dtype: np.dtype | str = "u1"
    ) -> "Ragged":
        """View the bytes of a string or binary column as `dtype` values. The column must not contain nulls."""
        column = column.cast(pa.large_binary())
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one value per row."""
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(),
            len(self.bounds) - 1,
            [None, offsets, pa.py_buffer(self.values)],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.bounds.tolist())
        )

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def slice_batches(
    batches: Iterable[pa.RecordBatch], num_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `num_bytes` of `column` data, exceeding that by at most one row."""
    for batch in filter(len, batches):
        starts = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
        split_indices = np.flatnonzero(np.diff(starts // num_bytes)) + 1
        for start, stop in pairwise([0, *split_indices.tolist(), len(batch)]):
            yield batch.slice(start, stop - start)


def to_code_points(text: str, translate: Callable[[str], str]) -> np.ndarray:
    """Return the text's Unicode code points after applying `translate`.

    `translate` is called once per distinct character and must return a single character.
    """
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    lookup_table = np.bincount(code_points)
    unique_code_points = np.flatnonzero(lookup_table)
    lookup_table[unique_code_points] = [
        ord(translate(chr(code_point))) for code_point in unique_code_points.tolist()
    ]
    return lookup_table.astype(np.uint32)[code_points]
