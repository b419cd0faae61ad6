"""Per-tile processing for the Jaccard join: prune pairs with a bitmap filter, then verify by exact intersection.

A set's bitmap has one bit flipped per member (Sandes, Teodoro and Melo, 2020). The Hamming distance between two
bitmaps is at most the size of their sets' symmetric difference, which gives an upper bound on the overlap.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cinetally.llm.arrays import Ragged, lengths_to_offsets, ranges
from cinetally.llm.shingles import shingle_sets


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of `words`-word shingles have a Jaccard similarity of at least `percent`%."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"{self} needs at least one word and a percentage from 1 to 100"
            )

    def holds(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def prefix_length(self, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix filter lengths. Under any fixed ordering, the prefixes of matching sets share a member."""
        return sizes * (100 - self.percent) // 100 + 1

    def band(self, sizes: np.ndarray) -> np.ndarray:
        """Bucket set sizes into bands wide enough that matching sets fall in the same or adjacent bands."""
        return (np.log(np.maximum(sizes, 1)) / np.log(101 / self.percent)).astype(
            np.int32
        )


def bitmap_of(members: np.ndarray) -> bytes:
    """Build a bitmap whose width is a power of two, with at least two bits per member."""
    num_bits = max(64, 1 << (2 * len(members) - 1).bit_length())
    return np.packbits(
        np.bincount((members % num_bits).astype(np.int64), minlength=num_bits) % 2
    ).tobytes()


class Signatures:
    """The set sizes and bitmaps of a tile's rows. Wider bitmaps are XOR-folded to the narrowest width."""

    def __init__(self, rows: pa.Table, likeness: SimilarityConfig) -> None:
        bitmaps = Ragged.of_bytes(rows["bitmap"], np.uint64)
        width = bitmaps.lengths.min()
        self._bitmaps = np.bitwise_xor.reduceat(
            bitmaps.values.reshape(-1, width), bitmaps.bounds[:-1] // width
        )
        self._sizes = rows["n_shingles"].to_numpy()
        self._likeness = likeness

    def plausible(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose maximum possible overlap with `row` meets the similarity threshold."""
        size = self._sizes[row]
        sizes = self._sizes[candidates]
        hamming_distance = np.bitwise_count(
            self._bitmaps[candidates] ^ self._bitmaps[row]
        ).sum(axis=1, dtype=np.int64)
        max_overlap = np.minimum(
            (size + sizes - hamming_distance) // 2, np.minimum(size, sizes)
        )
        return candidates[self._likeness.holds(max_overlap, size, sizes)]


class Verifier:
    """Exact Jaccard similarity checks between the rows of a tile that includes the `text` column."""

    def __init__(self, rows: pa.Table, likeness: SimilarityConfig) -> None:
        self._signatures = Signatures(rows, likeness)
        self._sets = shingle_sets(rows["text"].combine_chunks(), likeness.words)
        self._sizes = self._sets.lengths
        self._likeness = likeness

    def linked(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose exact similarity to `row` meets the threshold."""
        candidates = self._signatures.plausible(row, candidates)
        if not len(candidates):
            return candidates
        values, bounds = self._sets
        shingles = values[bounds[row] : bounds[row + 1]]
        sizes = self._sizes[candidates]
        candidate_shingles = values[ranges(bounds[candidates], sizes)]
        is_shared = (
            shingles.take(np.searchsorted(shingles, candidate_shingles), mode="clip")
            == candidate_shingles
        )
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return candidates[self._likeness.holds(overlap, len(shingles), sizes)]


def filter_candidates(tile: pa.Table, likeness: SimilarityConfig) -> pa.Table:
    """Return one row per document that may match one on the tile's other side, with `on_left` and `on_right` flags."""
    ids = tile["doc_id"].to_numpy()
    on_left = tile["on_left"].to_numpy()
    signatures = Signatures(tile, likeness)
    right = np.flatnonzero(~on_left)
    keep_mask = np.zeros(len(tile), bool)
    for row in np.flatnonzero(on_left):
        candidates = signatures.plausible(row, right[ids[right] != ids[row]])
        keep_mask[candidates] = keep_mask[row] = len(candidates) > 0
    candidate_ids, first_indices = np.unique(ids[keep_mask], return_index=True)
    filtered = tile.drop_columns("on_left").take(
        np.flatnonzero(keep_mask)[first_indices]
    )
    for name, side_mask in (("on_left", on_left), ("on_right", ~on_left)):
        filtered = filtered.append_column(
            name, pa.array(np.isin(candidate_ids, ids[side_mask]))
        )
    return filtered


def find_spanning_links(tile: pa.Table, likeness: SimilarityConfig) -> pa.Table:
    """Link each document to the smallest id in its connected component within the tile.

    Pairs that are already connected are not compared.
    """
    ids = tile["doc_id"].to_numpy()
    verifier = Verifier(tile, likeness)
    components = ids.copy()
    for row in range(len(ids) - 1):
        matches = verifier.linked(
            row, row + np.flatnonzero(components[row:] != components[row])
        )
        if len(matches):
            merged = np.append(components[matches], components[row])
            components[np.isin(components, merged)] = merged.min()
    return pa.table({"doc_id": ids, "linked_id": components}).filter(ids != components)


def count_neighbors(tile: pa.Table, likeness: SimilarityConfig) -> pa.Table:
    """For each left-side document, sum the `copies` of the right-side documents that it matches.

    A pair can appear in several cells, but is counted only in the cell of its smallest common anchor and lower band.
    """
    anchor = tile["anchor"][0].as_py()
    verifier = Verifier(tile, likeness)
    smaller_anchors = [
        {other for other in anchors if other < anchor}
        for anchors in tile["anchors"].to_pylist()
    ]
    in_own_band = tile["at_home"].to_numpy()
    copies = tile["copies"].to_numpy()
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("on_left", "on_right")
    )
    counts = []
    for row in left:
        matches = verifier.linked(
            row, right[(right != row) & (in_own_band[right] | in_own_band[row])]
        )
        counts.append(
            sum(
                copies[other]
                for other in matches
                if smaller_anchors[row].isdisjoint(smaller_anchors[other])
            )
        )
    return pa.table(
        {"doc_id": tile["doc_id"].take(left), "n_links": pa.array(counts, pa.int64())}
    )
