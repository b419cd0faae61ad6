"""Tests comparing audience overlap and viewer similarity with brute-force results."""

import math
import random
from collections import Counter
from dataclasses import replace
from itertools import combinations, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from cinetally.operators import pair_counts
from cinetally.operators.minhash import (
    FALSE_NEGATIVE_RATE,
    lsh_band_params,
    similar_users,
)
from cinetally.operators.pair_counts import PairFilter
from cinetally.plans.audiences import (
    approx_similar_viewers,
    build_audiences,
    movie_clusters,
    nearest_movies,
)
from cinetally.session import task_count
from cinetally.workspace import materialize
from tests.support import assert_rows, event, make_df, collect_rows, run_sql


def audiences(spark, movies_by_user):
    events = [
        event(user, movie)
        for user, movies in movies_by_user.items()
        for movie in movies
    ]
    return build_audiences(
        make_df(
            spark,
            [
                *events,
                *events[:9],
                event(None, 1),
                event(1, None),
                event(1, 10**6, "pause"),
            ],
        )
    )


def assert_finds_similar(actual, movies_by_user):
    """Assert no duplicates or false positives, at least 90% recall, and no missed pairs of identical sets."""
    eligible_users = sorted(
        (user, movies) for user, movies in movies_by_user.items() if len(movies) >= 10
    )
    pairs = {
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(eligible_users, 2)
    }
    expected = {pair for pair in pairs if pair[3] >= 0.5}
    false_negatives = expected - set(actual)
    assert expected and len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(false_negatives) <= len(expected) / 10 and all(
        pair[3] < 1 for pair in false_negatives
    )


@pytest.mark.parametrize("size", ["spark", "as_if_large"])
def test_pair_and_triple_counts_are_exact_across_blocks_and_shards(
    spark, request, size
):
    request.getfixturevalue(size)
    rng = random.Random(1)
    catalogue = [-(2**31), 0, 2**31 - 1, *rng.sample(range(10**5), 15)]
    movies_by_user = {
        user: rng.sample(catalogue, rng.randint(1, 8)) for user in range(1, 40)
    } | {0: catalogue}
    movies_by_user |= {-user: movies_by_user[user] for user in range(1, 9)}
    tiled_audiences = replace(
        audiences(spark, movies_by_user), movies_per_block=6, views_per_shard=50
    )

    def count_frequent_itemsets(itemset_size):
        itemset_counts = Counter(
            itemset
            for movies in movies_by_user.values()
            for itemset in combinations(sorted(movies), itemset_size)
        )
        return [
            (*itemset, count) for itemset, count in itemset_counts.items() if count >= 3
        ]

    pairs_df = materialize(tiled_audiences.pairs(3), "pairs")
    assert_rows(pairs_df, count_frequent_itemsets(2))
    assert_rows(tiled_audiences.triples(pairs_df, 3), count_frequent_itemsets(3))


@pytest.mark.parametrize("views_per_shard", [10**7, 500])
def test_nearest_movies_match_brute_force_with_heavy_users(spark, views_per_shard):
    rng = random.Random(3)
    movies_by_user = {
        -user: set(rng.sample(range(200), 180)) for user in range(1, 11)
    } | {-11: set(range(200))}
    movies_by_user |= {user: set(rng.sample(range(12), 4)) for user in range(25)}
    movies_by_user |= {99: movies_by_user[-11], 100: movies_by_user[0]}
    viewers_by_movie = {
        movie: {user for user, movies in movies_by_user.items() if movie in movies}
        for movie in range(200)
    }
    expected = []
    for movie, viewers in viewers_by_movie.items():
        overlaps = [
            (
                other_movie,
                len(viewers & other_viewers),
                len(viewers & other_viewers) / len(viewers | other_viewers),
            )
            for other_movie, other_viewers in viewers_by_movie.items()
        ]
        ranked = sorted(
            (row for row in overlaps if row[0] != movie and row[1] >= 3),
            key=lambda row: -row[2],
        )
        expected += [(movie, rank, *row) for rank, row in enumerate(ranked[:10], 1)]
    assert_rows(
        nearest_movies(
            replace(audiences(spark, movies_by_user), views_per_shard=views_per_shard)
        ),
        expected,
    )


def test_heavy_user_pairs_are_distributed_across_tasks_and_pruned_to_top_k(spark):
    heavy_user_audiences = audiences(
        spark, {user: range(user, user + 600) for user in range(3)}
    )

    def score_first_partition_only(shared, viewers, other_viewers):
        return shared * (TaskContext.get().partitionId() == 0)

    pair_count = heavy_user_audiences.pairs(
        3, PairFilter(score_first_partition_only, at_least=1, best=2)
    ).count()
    assert 0 < pair_count < 2 * 600 * 1.5 / task_count(spark)


def test_tile_counts_are_exact_with_bounded_memory():
    user_count = 2000
    batch_count = 60
    allocated_bytes = []

    def generate_batches():
        baseline_bytes = pa.total_allocated_bytes()
        for batch_index in range(batch_count):
            allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
            other_movies = np.append(0, np.arange(1, 51) + batch_index).astype(np.int32)
            list_columns = {
                "movies": [0],
                "viewers": [1],
                "owners": [0],
                "others": other_movies,
                "other_viewers": np.ones(51, int),
            }
            row = {"anchor": 0, "shards": 1, "stripe": 0, "weight": 2} | list_columns
            yield pa.RecordBatch.from_pylist([row] * user_count)

    actual = pa.Table.from_batches(
        pair_counts._make_tile_counter(3, None)(generate_batches())
    ).to_pydict()
    batches_per_movie = Counter(
        partner + batch_index
        for batch_index in range(batch_count)
        for partner in range(1, 51)
    )
    assert list(zip(actual["partner"], actual["shared"])) == [
        (movie, 2 * user_count * batches_per_movie[movie])
        for movie in sorted(batches_per_movie)
    ]
    assert max(allocated_bytes) < 24 << 20


def test_partition_count_scales_with_distinct_pairs(spark, monkeypatch):
    monkeypatch.setattr(
        pair_counts, "_MOST_TOTALS_PER_TILE", 60**2 // (2 * task_count(spark))
    )
    pairs_df = audiences(spark, {user: range(60) for user in range(3)}).pairs(3)
    assert pairs_df.rdd.getNumPartitions() >= 2 * task_count(spark)
    assert_rows(pairs_df, [(*movies, 3) for movies in combinations(range(60), 2)])


def test_clusters_are_transitive_and_require_25_percent_audience_overlap(spark):
    connected_audiences = {9: range(6), 5: range(3, 12), 7: range(9, 13)}
    viewers_by_movie = connected_audiences | {
        2: range(20, 26),
        3: range(23, 33),
        4: range(40, 42),
        6: range(40, 42),
    }
    movies_by_user = {
        user: [movie for movie, viewers in viewers_by_movie.items() if user in viewers]
        for user in range(42)
    }
    expected = [
        (9, 5, 3),
        (5, 5, 3),
        (7, 5, 3),
        *[(movie, movie, 1) for movie in (2, 3, 4, 6)],
    ]
    assert_rows(movie_clusters(audiences(spark, movies_by_user)), expected)


@pytest.mark.parametrize("size", ["spark", "as_if_large"])
def test_finds_similar_users_with_skewed_movies_and_duplicate_histories(
    spark, request, size
):
    request.getfixturevalue(size)
    rng = random.Random(2)
    movies_by_user = {
        user: {*range(6), *rng.sample(range(6, 70), rng.randint(3, 7))}
        for user in range(150)
    }
    movies_by_user |= {user: movies_by_user[0] | {99} for user in range(-12, 0)} | {
        500: set(range(70))
    }
    tiled_audiences = replace(audiences(spark, movies_by_user), movies_per_block=30)
    assert_finds_similar(
        collect_rows(similar_users(tiled_audiences, 10, 0.5, crowded=4)), movies_by_user
    )


def test_finds_pairs_at_similarity_threshold_across_set_sizes(spark):
    movies_by_user = {}
    for pair_index, (shared_count, exclusive_count) in enumerate(
        [(7, 3), (10, 0), (10, 5), (40, 20), (300, 0)] * 8
    ):
        movies = range(1000 * pair_index, 1000 * pair_index + 2 * shared_count)
        movies_by_user |= {
            2 * pair_index: set(movies[: shared_count + exclusive_count]),
            2 * pair_index + 1: set(movies[exclusive_count:]),
        }
    assert_finds_similar(
        collect_rows(similar_users(audiences(spark, movies_by_user), 10, 0.5)),
        movies_by_user,
    )


def test_finds_similar_viewers_in_recorded_data(spark, recorded_data):
    query = """
        SELECT user_id, list(movie_id) FROM viewing_events
        WHERE event_type = 'view' AND user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY user_id"""
    movies_by_user = {
        user: set(movies) for user, movies in run_sql(query, recorded_data)[1]
    }
    assert_finds_similar(
        collect_rows(approx_similar_viewers(spark, recorded_data)), movies_by_user
    )


def test_lsh_banding_bounds_false_negative_rate_across_set_sizes(spark):
    rows_per_band, band_count_col = lsh_band_params(10, 0.5)
    bands_by_size = dict(
        spark.range(10, 80).toDF("size").select("size", band_count_col).collect()
    )
    for smaller, larger in combinations_with_replacement(bands_by_size, 2):
        min_overlap = math.ceil((smaller + larger) / 3)
        collision_prob = math.comb(min_overlap, rows_per_band) / math.comb(
            smaller + larger - min_overlap, rows_per_band
        )
        assert (
            min_overlap > smaller
            or (1 - collision_prob)
            ** min(bands_by_size[smaller], bands_by_size[larger])
            <= FALSE_NEGATIVE_RATE
        )
