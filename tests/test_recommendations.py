"""Compare recommendations with a brute-force reference implementation on a synthetic history."""

import random

import pytest

from cinetally.models import recommendations as model
from cinetally.plans.audiences import MIN_SHARED_VIEWERS, build_audiences
from cinetally.session import task_count
from tests.support import assert_rows, event, make_df


@pytest.mark.parametrize("size", ["spark", "as_if_large"])
def test_partitions_scale_with_candidate_count_and_scores_match_brute_force(
    spark, request, monkeypatch, size
):
    request.getfixturevalue(size)
    rng = random.Random(4)
    movies_by_user = {
        user: set(rng.sample(range(user % 3 * 6, user % 3 * 6 + 9), 4))
        for user in range(30)
    }
    movies_by_user |= {99: set(range(19))}
    viewers = {
        movie: {user for user in movies_by_user if movie in movies_by_user[user]}
        for movie in set().union(*movies_by_user.values())
    }
    popular_movies = sorted(viewers, key=lambda movie: (-len(viewers[movie]), movie))

    def iter_score_terms(user, movie):
        popularity = len(viewers[movie]) / len(movies_by_user)
        if movie in popular_movies[: len(movies_by_user[user]) + 10]:
            yield popularity * model.POPULARITY_WEIGHT
        for watched_movie in movies_by_user[user]:
            shared_viewers = len(viewers[watched_movie] & viewers[movie])
            excess = (
                shared_viewers / (len(viewers[watched_movie]) + model.AUDIENCE_DAMPING)
                - popularity
            )
            if shared_viewers >= MIN_SHARED_VIEWERS and excess >= model.MIN_EXCESS:
                yield excess

    expected = []
    for user, watched in movies_by_user.items():
        ranked = sorted(
            (-sum(iter_score_terms(user, movie)), movie)
            for movie in viewers.keys() - watched
        )
        expected += [
            (user, rank, movie, -neg_score)
            for rank, (neg_score, movie) in enumerate(ranked[:10], 1)
        ]

    num_tasks = task_count(spark) + 1
    monkeypatch.setattr(model, "OFFERS_PER_TASK", len(expected) / num_tasks)
    result = model.recommendations(
        build_audiences(
            make_df(
                spark,
                [
                    event(user, movie)
                    for user, watched in movies_by_user.items()
                    for movie in watched
                ],
            )
        )
    )
    assert result.rdd.getNumPartitions() >= 2 * num_tasks
    assert_rows(result, expected)
