"""Exact document self-join on the Jaccard similarity of word shingles, computed in size-banded tiles.

Size bands alone would leave a fixed fraction of all pairs, so lossless prefix filtering is applied first. Shingles
are ordered by corpus frequency, and similar documents must share one among roughly their rarest 20%.
The first document containing such a shingle is its *anchor*. A *cell* holds the documents of one anchor and two
adjacent size bands, and a *tile* is a pair of bounded-size blocks from one cell.

Candidates in each tile are filtered on bitmaps alone. Only those that pass are joined to their texts for exact
set intersection.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from cinetally.llm.components import propagate_min_ids
from cinetally.llm.corpus import (
    select_texts_with_unique_ids,
    deduplicate_by_id,
    hash_bucket,
    stores_result,
    with_salted_aggregates,
)
from cinetally.llm.set_tiles import (
    SimilarityConfig,
    bitmap_of,
    count_neighbors,
    filter_candidates,
    find_spanning_links,
)
from cinetally.llm.shingles import shingle_sets
from cinetally.llm.tallies import ChunkedCorpus, Entries
from cinetally.operators.joins import join_lookup
from cinetally.workspace import materialize

# Target number of documents per block. Blocks hold fewer when documents are long.
BLOCK_DOCUMENTS = 256
_SHINGLES_PER_DOCUMENT = 2000

_CELL_KEYS = ["anchor", "band"]
_TILE_KEYS = [*_CELL_KEYS, "left_block", "right_block"]
_SETS_SCHEMA = "doc_id bigint, n_shingles bigint, band int, anchors array<bigint>, bitmap binary, digest binary, text string"


@stores_result
def similarity_classes(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    A text shorter than one shingle counts as a single shingle. A null text or one without words has no shingles
    and matches nothing. Shingles are compared as 64-bit hashes. Rows with a null id are dropped, rows with the
    same id count as one document, and empty input gives empty output.

    Multi-block cells are first joined in a ring, each block with the next, which connects large duplicate clusters
    at linear cost. Only documents outside the cell's largest component are then joined with all of its blocks.
    """
    signatures = _build_set_signatures(docs, likeness)
    members = _assign_cells(signatures, block_documents)
    ring_tiles = _build_tiles(
        members,
        members,
        lambda block: array((block + 1) % col("blocks")),
        _previous_block,
    )
    components = propagate_min_ids(_join_tiles(ring_tiles, signatures, likeness))
    multi_block_members = members.filter(col("blocks") > 1)
    if not multi_block_members.isEmpty():
        unresolved = materialize(
            _flag_minority_members(multi_block_members, components), "unsettled-cells"
        )
        if not unresolved.isEmpty():
            extra_edges = _join_tiles(
                _build_cross_tiles(unresolved.filter("strays"), unresolved),
                signatures,
                likeness,
            )
            components = propagate_min_ids(components.union(extra_edges))
    component_id = coalesce("linked_id", "doc_id").alias("component_id")
    return signatures.join(components, "doc_id", "left").select(
        "doc_id", "n_shingles", component_id
    )


@stores_result
def count_links(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return each document's `doc_id` and `n_links`, the number of other documents similar to it.

    Edge cases are handled as in `similarity_classes`. Identical shingle sets are deduplicated first. Every link
    between distinct sets is then verified, so unlike `similarity_classes`, runtime is quadratic in the size of a
    near-duplicate cluster. The work is still split into evenly sized tiles, and the pairs are never materialized.
    """
    signatures = _build_set_signatures(docs, likeness)
    candidates = signatures.filter(col("digest").isNotNull()).select("doc_id", "digest")
    digest_groups = with_salted_aggregates(
        candidates, ["digest"], first_id=(F.min, "doc_id"), copies=(F.sum, lit(1))
    )
    digest_groups = materialize(digest_groups.drop("digest"), "equal-sets")
    deduplicated = signatures.join(
        digest_groups.filter(col("doc_id") == col("first_id")), "doc_id"
    )
    members = _assign_cells(deduplicated, block_documents)
    counts = (
        _filter_tile_candidates(_build_cross_tiles(members, members), likeness)
        .join(deduplicated.select("doc_id", "anchors", "copies", "text"), "doc_id")
        .groupBy(*_TILE_KEYS)
        .applyInArrow(
            lambda tile: count_neighbors(tile, likeness),
            "doc_id bigint, n_links bigint",
        )
        .groupBy(col("doc_id").alias("first_id"))
        .agg(F.sum("n_links").alias("n_links"))
    )
    n_links = (zeroifnull("n_links") + zeroifnull(col("copies") - 1)).alias("n_links")
    return signatures.join(
        digest_groups.join(counts, "first_id", "left"), "doc_id", "left"
    ).select("doc_id", n_links)


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, preserving all columns."""
    docs = deduplicate_by_id(docs)
    duplicates = similarity_classes(docs, likeness).filter(
        col("doc_id") != col("component_id")
    )
    return join_lookup(
        docs, duplicates.select("doc_id"), ["doc_id"], "left_anti"
    ).select(docs["*"])


def _build_set_signatures(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle set size, plus anchors, bitmap, digest and text for those that could match."""
    corpus = ChunkedCorpus(select_texts_with_unique_ids(docs))
    # Count shingles by a hash prefix long enough to make collisions rare. A collision only adds an anchor.
    key_bits = min(63, corpus.size.bit_length() + 2)
    return materialize(
        corpus.tally(
            partial(_read_chunk, likeness, key_bits), _SETS_SCHEMA, min_count=2
        ),
        "shingle-sets",
    )


def _read_chunk(
    likeness: SimilarityConfig, key_bits: int, chunk: pa.RecordBatch
) -> tuple[Entries, Callable]:
    shingles = shingle_sets(chunk["text"], likeness.words)
    keys = (shingles.values >> (64 - key_bits)).view(np.int64)
    sizes = shingles.lengths
    entries = Entries(
        keys,
        np.ones_like(keys),
        np.repeat(chunk["doc_id"].to_numpy(), sizes),
        np.zeros_like(keys),
    )

    def build_signatures(totals: Entries) -> pa.Table:
        prefix_lengths = likeness.prefix_length(sizes)
        singleton_counts = np.diff(
            np.searchsorted(np.flatnonzero(totals.count == 1), shingles.bounds)
        )
        is_candidate = singleton_counts < np.minimum(prefix_lengths, sizes)
        anchors = [[]] * len(chunk)
        bitmaps = [None] * len(chunk)
        digests = [None] * len(chunk)
        for row in np.flatnonzero(is_candidate):
            doc_slice = slice(*shingles.bounds[row : row + 2])
            rarest_shared = np.argsort(totals.count[doc_slice], kind="stable")[
                singleton_counts[row] : prefix_lengths[row]
            ]
            anchors[row] = np.unique(totals.doc_id[doc_slice][rarest_shared])
            bitmaps[row], digests[row] = bitmap_of(
                shingles.values[doc_slice]
            ), xxh3_128_digest(shingles.values[doc_slice])
        return pa.table(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": sizes,
                "band": likeness.band(sizes),
                "anchors": pa.array(anchors, pa.list_(pa.int64())),
                "bitmap": pa.array(bitmaps, pa.binary()),
                "digest": pa.array(digests, pa.binary()),
                "text": pc.if_else(is_candidate, chunk["text"], None),
            }
        )

    return entries, build_signatures


def _assign_cells(signatures: DataFrame, block_documents: int) -> DataFrame:
    """Assign each document to the cells of its band and the band below, per anchor. Drop cells with no pairs."""
    load = (
        greatest(lit(1), ceil(col("n_shingles") / _SHINGLES_PER_DOCUMENT))
        / block_documents
    )
    members = (
        signatures.select(
            "doc_id",
            "n_shingles",
            "bitmap",
            "band",
            load.alias("load"),
            explode("anchors").alias("anchor"),
        )
        .withColumn("at_home", explode(lit([True, False])))
        .withColumn("band", col("band") - (~col("at_home")).cast("int"))
    )
    aggregates = {
        "documents": (F.sum, lit(1)),
        "cell_load": (F.sum, "load"),
        "has_home": (F.max, "at_home"),
    }
    cells = with_salted_aggregates(members, _CELL_KEYS, **aggregates).filter(
        (col("documents") > 1) & col("has_home")
    )
    n_blocks = ceil("cell_load").cast("int")
    return materialize(
        cells.withColumns({"blocks": n_blocks, "left_blocks": n_blocks}).drop(
            *aggregates
        ),
        "cell-members",
    )


def _flag_minority_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of cells that contain more than one component.

    `strays` flags members outside the largest component, and `left_blocks` is the number of blocks they need.
    """
    labelled = members.join(components, "doc_id", "left").withColumn(
        "linked_id", coalesce("linked_id", "doc_id")
    )
    with_sizes = materialize(
        with_salted_aggregates(
            labelled, [*_CELL_KEYS, "linked_id"], peers=(F.sum, lit(1))
        ),
        "cell-classes",
    )
    with_largest = with_salted_aggregates(
        with_sizes,
        _CELL_KEYS,
        main=(F.max, struct("peers", "linked_id")),
        members=(F.sum, lit(1)),
    )
    n_minority_blocks = ceil(
        col("blocks") * (col("members") - col("main.peers")) / col("members")
    ).cast("int")
    is_minority = col("linked_id") != col("main.linked_id")
    return with_largest.withColumns(
        {"strays": is_minority, "left_blocks": n_minority_blocks}
    ).filter(col("left_blocks") > 0)


def _previous_block(block: Column) -> Column:
    return array(pmod(block - 1, "blocks"))


def _build_cross_tiles(left: DataFrame, right: DataFrame) -> DataFrame:
    """Build a tile for every pair of left and right blocks in each cell."""
    right_blocks, left_blocks = (
        sequence(lit(0), col(count_col) - 1) for count_col in ("blocks", "left_blocks")
    )
    return _build_tiles(left, right, lambda _: right_blocks, lambda _: left_blocks)


def _build_tiles(
    left: DataFrame,
    right: DataFrame,
    get_right_blocks: Callable[[Column], Column],
    get_left_blocks: Callable[[Column], Column],
) -> DataFrame:
    """Replicate signatures into tiles, given functions mapping a block to its paired blocks on the other side."""

    def build_side(
        members: DataFrame,
        block_col: str,
        count_col: str,
        paired_col: str,
        pair_fn: Callable[[Column], Column],
    ) -> DataFrame:
        return (
            members.withColumn(
                block_col, hash_bucket(col(count_col), "doc_id", "anchor")
            )
            .withColumn(paired_col, explode(pair_fn(col(block_col))))
            .select(
                *_TILE_KEYS,
                "doc_id",
                "n_shingles",
                "bitmap",
                "at_home",
                lit(block_col == "left_block").alias("on_left")
            )
        )

    left_side = build_side(
        left, "left_block", "left_blocks", "right_block", get_right_blocks
    )
    return left_side.union(
        build_side(right, "right_block", "blocks", "left_block", get_left_blocks)
    )


def _filter_tile_candidates(tiles: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    schema = tiles.withColumn("on_right", col("on_left")).schema
    return tiles.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: filter_candidates(tile, likeness), schema
    )


def _join_tiles(
    tiles: DataFrame, signatures: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return spanning edges that preserve the connectivity of all matches, at most one per document and tile."""
    return (
        _filter_tile_candidates(tiles, likeness)
        .join(
            signatures.filter(col("text").isNotNull()).select("doc_id", "text"),
            "doc_id",
        )
        .groupBy(*_TILE_KEYS)
        .applyInArrow(
            lambda tile: find_spanning_links(tile, likeness),
            "doc_id bigint, linked_id bigint",
        )
    )
