"""Check PageRank, connected components and rating effects against brute force on small- and large-input code paths."""

import random
from collections import Counter, defaultdict
from itertools import pairwise
from statistics import fmean

import pytest

from cinetally.equivalent_sql import with_shared_ctes
from cinetally.operators.effects import fit_effects
from cinetally.operators.graphs import connected_components
from cinetally.plans.movies import (
    adjusted_movie_ratings,
    movie_pagerank,
    view_path_pagerank,
)
from tests.support import assert_rows, at, event, make_df, collect_rows, run_sql, table


def brute_force_pagerank(paths, iterations):
    nodes = {movie for path in paths for movie in path}
    weights = Counter(
        edge for path in paths for edge in pairwise(path) if edge[0] != edge[1]
    )
    out_degree = Counter(source for source, _ in weights.elements())

    def transition_prob(source, target):
        return (
            weights[source, target] / out_degree[source]
            if out_degree[source]
            else 1 / len(nodes)
        )

    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        scores = {
            node: 0.15 / len(nodes)
            + 0.85 * sum(scores[n] * transition_prob(n, node) for n in nodes)
            for node in nodes
        }
    return scores.items()


def brute_force_effects(ratings, damping, iterations):
    mean = fmean(rating for *_, rating in ratings)
    effects = [defaultdict(float), defaultdict(float)]
    for axis in (1, 0) * iterations:
        for entity_id in {row[axis] for row in ratings}:
            residuals = [
                row[2] - mean - effects[1 - axis][row[1 - axis]]
                for row in ratings
                if row[axis] == entity_id
            ]
            effects[axis][entity_id] = sum(residuals) / (len(residuals) + damping)
    return mean, *effects


def test_pagerank_matches_brute_force_on_edge_case_data(spark, odd_data):
    sql = """
        SELECT list(movie_id ORDER BY event_ts, movie_id)
        FROM (SELECT DISTINCT user_id, movie_id, event_ts FROM history WHERE event_type = 'view')
        WHERE COLUMNS(*) IS NOT NULL GROUP BY user_id"""
    paths = [path for [path] in run_sql(with_shared_ctes(sql), odd_data)[1]]
    assert_rows(movie_pagerank(spark, odd_data), brute_force_pagerank(paths, 20))


@pytest.mark.parametrize("size", ["spark", "as_if_large"])
def test_pagerank_redistributes_scores_of_dangling_and_isolated_nodes(
    spark, request, size
):
    request.getfixturevalue(size)
    paths = [[1, 2, 1, 2, 3], [1, 1, 4], [5], [6, 1, 7], [1, 8]]
    views = [
        (user, step, movie)
        for user, path in enumerate(paths)
        for step, movie in enumerate(path)
    ]
    events = [event(user, movie, time=at(seconds=step)) for user, step, movie in views]
    events += [
        events[0],
        event(None, 9),
        event(0, 9, time="never"),
        event(0, 9, "pause"),
    ]
    assert_rows(
        view_path_pagerank(make_df(spark, events), iterations=3),
        brute_force_pagerank(paths, 3),
    )


def test_adjusted_ratings_match_brute_force_on_edge_case_data(spark, odd_data):
    sql = """
        SELECT user_id, movie_id, avg(rating) FROM viewing_events
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY ALL"""
    ratings = run_sql(sql, odd_data)[1]
    mean, _, movie_effects = brute_force_effects(ratings, damping=5, iterations=10)
    by_movie = {
        movie: [rating for _, movie_id, rating in ratings if movie_id == movie]
        for movie in movie_effects
    }
    expected = [
        (movie, len(by_movie[movie]), fmean(by_movie[movie]), mean + effect)
        for movie, effect in movie_effects.items()
    ]
    assert_rows(adjusted_movie_ratings(spark, odd_data), expected)


def test_effects_fit_without_broadcast_and_predict_for_unseen_ids(spark, as_if_large):
    rng = random.Random(1)
    rated_pairs = [
        (user, movie)
        for user in range(12)
        for movie in range(6)
        if movie * user % 3 == 0
    ]
    ratings = [(*pair, float(rng.randint(1, 5))) for pair in rated_pairs]
    mean, user_effects, movie_effects = brute_force_effects(
        ratings, damping=2, iterations=2
    )
    ratings_df = table(spark, ratings, "user_id int, movie_id int, vote double")
    model = fit_effects(ratings_df, "vote", damping=2, iterations=2)
    pairs = [(1, 1), (1, 99), (99, 1), (99, 99)]
    predictions_df = model.predict(
        table(spark, pairs, "user_id int, movie_id int"), "stars", 1, 5
    )
    assert_rows(
        predictions_df,
        [
            (user, movie, mean + user_effects[user] + movie_effects[movie])
            for user, movie in pairs
        ],
    )


def test_connected_components_of_long_chain_star_and_pair(spark):
    expected = [set(range(60)), set(range(100, 130)), {-1, -2}]
    edges = [
        *pairwise(range(60)),
        *[(leaf, 100) for leaf in range(101, 130)],
        (-1, -2),
        (-2, -1),
    ]
    components = defaultdict(set)
    for node, component in collect_rows(
        connected_components(table(spark, edges, "source int, target int"), 100)
    ):
        components[component].add(node)
    assert sorted(components.values(), key=len, reverse=True) == expected
    assert all(component in members for component, members in components.items())
