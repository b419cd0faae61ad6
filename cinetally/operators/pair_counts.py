"""Count movie co-occurrences across users' lists as a tiled sparse matrix product.

A self-join of views on user would produce a row for every movie pair of every user. Instead, each
user's movies are shuffled as one array, and each task counts pairs in NumPy and emits only its totals.

The unit of work is a *tile*. Lists are partitioned into *shards* to bound a tile's input, and a very large
catalogue is partitioned into *blocks* to bound each array. A shard's cost is the sum of its squared list
lengths, and determines how many *stripes* it is split into, each counting a disjoint subset of movies.

Tiles are read in chunks, keeping only running totals. The stripe count is high enough to bound those too.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    size,
    transform,
    xxhash64,
    zeroifnull,
)

from cinetally.operators.joins import join_lookup
from cinetally.session import task_count
from cinetally.workspace import materialize

# Approximate bounds on pairs per tile. Smaller tiles improve parallelism but must justify their startup overhead.
_MAX_PAIRS_PER_TILE = 200_000_000
_MIN_PAIRS_PER_TILE = 50_000
# Approximate per-task memory limits: bytes of buffered lists, and number of running totals (20 bytes each).
_CHUNK_BYTES = 8 << 20
_MOST_TOTALS_PER_TILE = 4_000_000

_SHARD_KEYS = ["anchor", "block", "other_block", "shard"]
_LIST_COLUMNS = ("movies", "viewers", "others", "other_viewers")


@dataclass(frozen=True)
class PairFilter:
    """A filter pushed down into each tile to prune pairs before the shuffle.

    `score` takes the shared viewer counts and the audience sizes of a movie and its partners as arrays, and must be
    non-decreasing in the shared count. A partner passes if it scores >= `at_least` and is in the movie's top `best`.
    Callers must still filter the result: a tile with partial counts prunes only pairs that cannot pass at any total.
    """

    score: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    at_least: float = -np.inf
    best: int | None = None


def count_pairs(
    movie_lists: DataFrame,
    min_shared: int,
    movie_count: int,
    blocks: int,
    pair_filter: PairFilter | None = None,
) -> DataFrame:
    """Count `shared` users per `anchor`, `movie` and `partner`, keeping counts of at least `min_shared`.

    Without `pair_filter`, each pair appears once with the larger id as partner; with it, both directions are counted.
    `movie_lists` holds the ascending `movies` and their `viewers` per `anchor`, `user_id` and `block`, the number of
    users each row represents (`weight`), and each anchor's number of `shards`. Anchors are counted independently.
    """
    tile_rows = materialize(_distinct_tile_rows(movie_lists, blocks), "pair-lists")
    cost = F.sum(size("movies").cast("bigint") * size("others")).alias("work")
    state_size = least("work", lit(math.ceil(movie_count / blocks) ** 2))
    shard_costs = materialize(tile_rows.groupBy(*_SHARD_KEYS).agg(cost), "pair-work")
    sums = (zeroifnull(F.sum(column)) for column in ("work", state_size))
    shard_count, total_cost, total_state_size = shard_costs.agg(
        count("*"), *sums
    ).first()
    min_tiles = math.ceil(
        max(total_cost / _MAX_PAIRS_PER_TILE, total_state_size / _MOST_TOTALS_PER_TILE)
    )
    num_tasks = max(task_count(movie_lists.sparkSession), min_tiles)
    pairs_per_tile = max(total_cost / num_tasks, _MIN_PAIRS_PER_TILE)
    required_stripes = greatest(
        col("work") / pairs_per_tile, state_size / _MOST_TOTALS_PER_TILE
    )
    stripe_counts = shard_costs.select(
        *_SHARD_KEYS, ceil(required_stripes).alias("stripes")
    )
    # Assign a shard's stripes to tasks round-robin; hashing could put several in the same task.
    task_id = pmod(F.hash(*_SHARD_KEYS) + col("stripe"), lit(num_tasks)).cast("int")

    def filter_to_stripe(name: str) -> Column:
        return F.filter(name, lambda _, index: col("owners")[index] == col("stripe"))

    return (
        join_lookup(tile_rows, stripe_counts, _SHARD_KEYS, lookup_rows=shard_count)
        .withColumn(
            "owners", transform("movies", lambda movie: pmod(F.hash(movie), "stripes"))
        )
        .withColumn("stripe", explode(array_distinct("owners")))
        .withColumns(
            {
                "task": task_id,
                "movies": filter_to_stripe("movies"),
                "viewers": filter_to_stripe("viewers"),
            }
        )
        .drop("owners")
        .repartitionById(num_tasks, "task")
        .groupBy("task", *_SHARD_KEYS, "stripe")
        .applyInArrow(
            _make_tile_counter(min_shared, pair_filter),
            "anchor int, movie int, partner int, shared bigint",
        )
        .repartition(num_tasks, "anchor", "movie", "partner")
        .groupBy("anchor", "movie", "partner")
        .agg(F.sum("shared").alias("shared"))
        .filter(col("shared") >= min_shared)
    )


def _distinct_tile_rows(movie_lists: DataFrame, blocks: int) -> DataFrame:
    """Pair each block of a user's `movies` with each of their blocks as `others`; deduplicate by summing weights."""
    renames = {"block": "other_block", "movies": "others", "viewers": "other_viewers"}
    if blocks > 1:
        block_pairs = movie_lists.join(
            movie_lists.drop("shards", "weight")
            .withColumnsRenamed(renames)
            .hint("merge"),
            ["anchor", "user_id"],
        )
    else:
        block_pairs = movie_lists.withColumns(
            {target: col(source) for source, target in renames.items()}
        )
    return (
        block_pairs.groupBy("anchor", "shards", *renames, *renames.values())
        .agg(F.sum("weight").alias("weight"))
        .withColumn("shard", pmod(xxhash64("movies", "others"), "shards"))
    )


def _make_tile_counter(
    min_shared: int, pair_filter: PairFilter | None
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a UDF for Gustavson's row-wise product of one tile, as a closure so executors don't need this package."""
    score_fn, min_score, top_n = (
        (pair_filter.score, pair_filter.at_least, pair_filter.best)
        if pair_filter
        else (None, None, None)
    )

    def passes_filter(
        shared: np.ndarray, viewers: int, other_viewers: np.ndarray, is_final: bool
    ) -> np.ndarray:
        if not is_final:
            return (
                score_fn(np.minimum(viewers, other_viewers), viewers, other_viewers)
                >= min_score
            )
        scores = np.where(
            shared >= min_shared, score_fn(shared, viewers, other_viewers), -np.inf
        )
        in_top_n = np.zeros(len(shared), bool)
        in_top_n[np.argsort(-scores, kind="stable")[:top_n]] = True
        return in_top_n & (scores >= min_score)

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= _CHUNK_BYTES:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.Table.from_batches(buffer)

    def accumulate_counts(
        chunk: pa.Table, totals: dict[tuple[int, int], tuple[np.ndarray, ...]]
    ) -> None:
        """Update `totals`, which maps (movie, viewers) to (sorted partners, their viewers, shared user counts)."""
        list_arrays = {name: chunk[name].combine_chunks() for name in _LIST_COLUMNS}
        movies, viewers, other_movies, other_viewers = (
            column.flatten().to_numpy() for column in list_arrays.values()
        )
        if not score_fn:
            viewers = np.zeros_like(movies)
            other_viewers = np.zeros_like(other_movies)
        parent_indices = list_arrays["movies"].value_parent_indices().to_numpy()
        lengths = list_arrays["others"].value_lengths().to_numpy()
        end_offsets = np.cumsum(lengths)
        weights = chunk["weight"].to_numpy()
        movie_order = np.argsort(movies)

        for movie_indices in np.split(
            movie_order, np.flatnonzero(np.diff(movies[movie_order])) + 1
        ):
            key = (movies[movie_indices[0]], viewers[movie_indices[0]])
            row_indices = parent_indices[movie_indices]
            row_lengths = lengths[row_indices]
            partner_indices = np.repeat(
                end_offsets[row_indices] - np.cumsum(row_lengths), row_lengths
            ) + np.arange(row_lengths.sum())
            updates = (
                other_movies[partner_indices],
                other_viewers[partner_indices],
                np.repeat(weights[row_indices], row_lengths),
            )
            partners, partner_viewers, shared = (
                map(np.concatenate, zip(totals[key], updates))
                if key in totals
                else updates
            )
            order = np.argsort(partners)
            starts = np.append(0, np.flatnonzero(np.diff(partners[order])) + 1)
            totals[key] = (
                partners[order[starts]],
                partner_viewers[order[starts]],
                np.add.reduceat(shared[order], starts),
            )

    def count_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for chunk in iter_chunks(batches):
            [tile] = chunk.select(["anchor", "shards"]).slice(0, 1).to_pylist()
            accumulate_counts(chunk, totals)
        is_final = tile["shards"] == 1
        for (movie, viewers), (partners, other_viewers, shared) in totals.items():
            shared[partners == movie] = 0
            mask = shared >= (min_shared if is_final else 1)
            if score_fn:
                mask &= passes_filter(shared, viewers, other_viewers, is_final)
            else:
                mask &= partners > movie
            if mask.any():
                anchor, movie = (
                    np.full(mask.sum(), value, np.int32)
                    for value in (tile["anchor"], movie)
                )
                partners, shared = partners[mask], shared[mask]
                yield pa.record_batch(
                    {
                        "anchor": anchor,
                        "movie": movie,
                        "partner": partners,
                        "shared": shared,
                    }
                )

    return count_tile
