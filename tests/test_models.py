"""Model tests: accuracy on held-out data, no leakage of future data, and sanity checks on small synthetic datasets."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import coalesce, col, expr, lit, when

from cinetally.equivalent_sql import with_shared_ctes
from cinetally.functions.events import with_event_timestamp
from cinetally.models.accounts import (
    account_scores,
    segments,
    unusual_account_scores,
    viewer_segments,
)
from cinetally.models.churn import churn_risks, predict_churn
from cinetally.models.embeddings import embeddings
from cinetally.models.forecasts import (
    forecast_hourly_load,
    forecast_movie_views,
    hourly_forecast,
    movie_forecasts,
)
from cinetally.models.outcomes import (
    completion_predictions,
    predict_completion,
    predict_ratings,
    rating_predictions,
)
from cinetally.models.recommendations import recommend_movies
from cinetally.models.up_next import stream_up_next_job
from cinetally.periods import TRAINING_PERIOD
from cinetally.session import configured
from cinetally.sources.dataset import read_history
from tests.support import assert_rows, at, event, make_df, collect_rows, run_sql

CUTOFF = TRAINING_PERIOD.end

# Reference SQL for each job's output, excluding the prediction (its last column).
GROUND_TRUTH_SQL = {
    predict_ratings: """
        SELECT user_id, movie_id, avg(rating) FROM history
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND event_ts IS NOT NULL AND rating BETWEEN 1 AND 5
        GROUP BY ALL HAVING min(event_ts) >= '2025-03-24'""",
    predict_completion: """
        SELECT *, EXISTS (
            FROM history AS later
            WHERE later.user_id = viewed.user_id AND later.movie_id = viewed.movie_id AND event_type = 'complete'
              AND event_ts BETWEEN view_time AND view_time + INTERVAL 4 HOUR)
        FROM (SELECT user_id, movie_id, min(event_ts) AS view_time
              FROM history WHERE event_type = 'view' GROUP BY ALL) viewed
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND view_time >= '2025-03-24'""",
    predict_churn: """
        SELECT user_id, max(event_ts) FILTER (event_ts < '2025-03-24') AS last_seen, max(event_ts) < '2025-03-24'
        FROM history WHERE user_id IS NOT NULL AND event_ts >= '2025-03-03' AND event_ts < '2025-03-31'
        GROUP BY user_id HAVING last_seen IS NOT NULL""",
    forecast_hourly_load: """
        SELECT range, count(event_ts) FROM range(TIMESTAMP '2025-03-24', TIMESTAMP '2025-03-31', INTERVAL 1 HOUR)
        LEFT JOIN history ON date_trunc('hour', event_ts) = range GROUP BY range""",
    forecast_movie_views: """
        SELECT movie_id, ahead, count(*) FILTER (event_ts::DATE = ahead)
        FROM (SELECT *, DATE '2025-03-24' + unnest(range(7))::INT AS ahead FROM history)
        WHERE event_type = 'view' AND movie_id IS NOT NULL
        GROUP BY ALL HAVING bool_or(event_ts >= '2025-03-03' AND event_ts < '2025-03-24')""",
    viewer_segments: """
        SELECT user_id, ln(count(*)), count(*) FILTER (event_type = 'complete') / count(*),
               count(*) FILTER (event_type = 'pause') / count(*), count(*) FILTER (hour(event_ts) >= 18) / count(*)
        FROM history WHERE user_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY user_id""",
}
PREDICTION_RANGES = {
    predict_ratings: (1, 5),
    predict_completion: (0, 1),
    predict_churn: (0, 1),
    viewer_segments: (0, 4),
}


def query(sql, data_dir):
    return run_sql(with_shared_ctes(sql), data_dir)[1]


def to_pandas(df):
    return pd.DataFrame(collect_rows(df), columns=df.columns)


def area_under_curve(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def viewed_movies(data_dir, time_predicate):
    sql = f"""
        SELECT user_id, list(movie_id) FROM history
        WHERE event_type = 'view' AND user_id IS NOT NULL AND movie_id IS NOT NULL AND event_ts {time_predicate}
        GROUP BY user_id"""
    return {user: set(movies) for user, movies in query(sql, data_dir)}


@pytest.mark.parametrize("job", GROUND_TRUTH_SQL, ids=lambda job: job.__name__)
def test_output_matches_ground_truth_and_predictions_are_in_range(spark, odd_data, job):
    result_df = job(spark, odd_data)
    assert_rows(
        result_df.select(result_df.columns[:-1]), query(GROUND_TRUTH_SQL[job], odd_data)
    )
    low, high = PREDICTION_RANGES.get(job, (0, 1e9))
    assert all(low <= row[-1] <= high for row in result_df.collect())


@pytest.mark.parametrize(
    ("model", "known", "future"),
    [
        (rating_predictions, CUTOFF, {"rating": "6 - rating"}),
        (
            completion_predictions,
            CUTOFF,
            {"event_type": "nullif(event_type, 'complete')"},
        ),
        (churn_risks, TRAINING_PERIOD, {"event_time": "NULL"}),
        (hourly_forecast, TRAINING_PERIOD, {"event_time": "NULL"}),
        (movie_forecasts, TRAINING_PERIOD, {"event_time": "NULL"}),
    ],
    ids=["ratings", "completion", "churn", "hourly", "movies"],
)
def test_future_data_does_not_leak_into_predictions(
    spark, data_root, model, known, future
):
    history_df = read_history(spark, str(data_root / "sf0.001"))
    is_past = coalesce(col("event_ts") < CUTOFF, lit(True))
    overrides = {
        name: when(is_past, col(name)).otherwise(expr(sql))
        for name, sql in future.items()
    }
    perturbed_df = (
        with_event_timestamp(history_df).withColumns(overrides).drop("event_ts")
    )
    expected_df = model(history_df, known)
    actual_df = model(perturbed_df, known)
    label_col = expected_df.columns[-2]
    assert_rows(actual_df.drop(label_col), collect_rows(expected_df.drop(label_col)))


def test_rating_rmse_beats_constant_baseline(spark, recorded_data):
    pdf = to_pandas(predict_ratings(spark, recorded_data))
    assert np.sqrt(
        np.mean((pdf.predicted_rating - pdf.actual_rating) ** 2)
    ) <= 0.9 * pdf.actual_rating.std(ddof=0)


def test_completion_auc_meets_threshold(spark, recorded_data):
    pdf = to_pandas(predict_completion(spark, recorded_data))
    assert area_under_curve(pdf.completed, pdf.probability) >= 0.65


def test_churn_auc_meets_threshold(spark, recorded_data):
    pdf = to_pandas(predict_churn(spark, recorded_data))
    assert area_under_curve(pdf.churned, pdf.risk) >= 0.8


def test_hourly_forecast_beats_mean_baseline(spark, recorded_data):
    pdf = to_pandas(forecast_hourly_load(spark, recorded_data))
    sql = "SELECT count(*) / 504 FROM history WHERE event_ts >= '2025-03-03' AND event_ts < '2025-03-24'"
    [[mean]] = query(sql, recorded_data)
    assert (pdf.forecast_events - pdf.actual_events).abs().sum() <= 0.6 * (
        mean - pdf.actual_events
    ).abs().sum()


def test_movie_forecasts_beat_previous_week_baseline(spark, recorded_data):
    rows = collect_rows(forecast_movie_views(spark, recorded_data))
    sql = "SELECT movie_id, event_ts::DATE + 7, count(*) FROM history WHERE event_type = 'view' GROUP BY ALL"
    counts = query(sql, recorded_data)
    baseline = Counter({(movie, day): count for movie, day, count in counts})
    error = sum(abs(forecast - actual) for *_, actual, forecast in rows)
    assert error <= 0.85 * sum(
        abs(baseline[movie, day] - actual) for movie, day, actual, _ in rows
    )


@pytest.mark.parametrize("dataset", ["odd_data", "recorded_data"])
def test_recommendations_are_complete_unseen_and_beat_popularity_baseline(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    train_views = viewed_movies(data_dir, "< '2025-03-24'")
    test_views = viewed_movies(data_dir, ">= '2025-03-24'")
    viewer_counts = Counter(
        movie for movies in train_views.values() for movie in movies
    )
    popular = sorted(viewer_counts, key=lambda movie: (-viewer_counts[movie], movie))
    recommendations = defaultdict(list)
    for user, *entry in sorted(collect_rows(recommend_movies(spark, data_dir))):
        recommendations[user].append(entry)

    assert recommendations.keys() <= train_views.keys()
    hits = baseline_hits = 0
    for user, seen in train_views.items():
        unseen = [movie for movie in popular if movie not in seen]
        ranks, movies, scores = (
            [entry[index] for entry in recommendations[user]] for index in range(3)
        )
        assert ranks == list(range(1, min(10, len(unseen)) + 1)) and scores == sorted(
            scores, reverse=True
        )
        assert len(set(movies) & set(unseen)) == len(ranks)
        hits += len(test_views.get(user, set()) & set(movies))
        baseline_hits += len(test_views.get(user, set()) & set(unseen[:10]))
    assert dataset == "odd_data" or hits >= 1.5 * baseline_hits


def test_segments_are_compact_and_assign_users_to_nearest_centroid(
    spark, recorded_data
):
    pdf = to_pandas(viewer_segments(spark, recorded_data))
    features = pdf.drop(columns=["user_id", "segment"])
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(pdf.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.98
    assert (
        squared_distances[pdf.index, pdf.segment].sum()
        <= 0.52 * (scaled_features**2).sum().sum()
    )


def test_identical_users_share_one_segment(spark):
    assert_rows(
        segments(make_df(spark, [event(user) for user in range(3)])).select("segment"),
        [[0]] * 3,
    )


def test_embeddings_cluster_movies_by_genre(spark):
    rng = random.Random(1)
    genres = [range(start, start + 8) for start in (0, 100, 200)]
    events = [
        event(user, movie, time=at(hours=step))
        for user in range(90)
        for step, movie in enumerate(
            [
                *rng.sample(genres[user % 3], 5),
                *rng.sample(rng.choice(genres), user % 2),
            ]
        )
    ]
    events += [
        event(500, 999),
        event(None, 998),
        event(1, 997, time="never"),
        event(1, None),
        *events[:20],
    ]
    vectors = {
        movie: np.array(vector)
        for movie, vector in collect_rows(
            embeddings(make_df(spark, events), dimensions=4)
        )
    }

    assert vectors.keys() == {999, *genres[0], *genres[1], *genres[2]}
    assert all(
        np.linalg.norm(vector) == pytest.approx(1, abs=1e-5)
        for vector in vectors.values()
    )
    for genre in genres:
        for movie in genre:
            nearest = sorted(
                vectors.keys() - {999},
                key=lambda other: -vectors[movie] @ vectors[other],
            )
            assert set(nearest[:8]) == set(genre)


def test_embeddings_distinguish_held_out_transitions_from_negative_samples(
    spark, recorded_data
):
    train_df = with_event_timestamp(read_history(spark, recorded_data)).where(
        col("event_ts") < CUTOFF
    )
    vectors = {
        movie: np.array(vector) for movie, vector in collect_rows(embeddings(train_df))
    }
    sql = """
        SELECT movie_id, lead(movie_id) OVER (PARTITION BY user_id ORDER BY event_ts, movie_id) FROM history
        WHERE event_type = 'view' AND user_id IS NOT NULL AND event_ts >= '2025-03-24' ORDER BY ALL"""
    positives = [
        (a, b)
        for a, b in query(sql, recorded_data)
        if a != b and {a, b} <= vectors.keys()
    ]
    negatives = [
        (a, b)
        for (a, _), (_, b) in zip(
            positives, random.Random(3).sample(positives, len(positives))
        )
        if a != b
    ]
    similarities = pd.Series(
        [vectors[a] @ vectors[b] for a, b in positives + negatives]
    )
    assert area_under_curve(similarities.index < len(positives), similarities) >= 0.7


def test_embeddings_do_not_depend_on_partitioning(spark, recorded_data):
    history_df = read_history(spark, recorded_data)
    vectors = dict(collect_rows(embeddings(history_df)))
    with configured(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        repartitioned_vectors = dict(
            collect_rows(embeddings(history_df.repartition(5)))
        )
    assert repartitioned_vectors == {
        movie: pytest.approx(vector, abs=1e-5) for movie, vector in vectors.items()
    }


def test_up_next_hit_rate_beats_popularity_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    view_filter = "event_type = 'view' AND user_id IS NOT NULL AND movie_id IS NOT NULL"
    train_sql = f"SELECT movie_id FROM history WHERE {view_filter} AND event_ts < '2025-03-30' GROUP BY 1"
    popular = [
        movie
        for (movie,) in query(
            f"{train_sql} ORDER BY count(*) DESC, 1 LIMIT 11", data_dir
        )
    ]
    views = query(
        f"""SELECT msg_partition, msg_offset, movie_id,
                   lead(movie_id) OVER (PARTITION BY user_id ORDER BY broker_ts, msg_partition, msg_offset)
            FROM message_events WHERE {view_filter}""",
        data_dir,
    )
    suggestions = {
        row[:2]: row.suggestions
        for row in stream_up_next_job(spark, data_dir).collect()
    }
    assert len(suggestions) == len(views) and all(
        len(set(suggestions[view[:2]]) - {view[2]}) == 10 for view in views
    )
    hits = sum(
        next_movie in suggestions[tuple(position)] for *position, _, next_movie in views
    )
    baseline_hits = sum(
        next_movie in [other for other in popular if other != movie][:10]
        for *_, movie, next_movie in views
    )
    assert hits >= 1.3 * baseline_hits


def test_bot_and_shared_account_have_highest_anomaly_scores(spark):
    rng = random.Random(2)

    def generate_events(user, concurrent_streams):
        for day in rng.sample(range(20), rng.randint(6, 10)):
            for movie in rng.sample(range(50), concurrent_streams):
                event_types = ["view", "pause", "resume", "complete"][
                    : rng.randint(2, 4)
                ]
                for step, event_type in enumerate(event_types):
                    yield event(
                        user,
                        movie,
                        event_type,
                        at(days=day, hours=8, minutes=25 * step),
                    )

    events = [
        record for user in range(200) for record in generate_events(user, 1)
    ] + list(generate_events(-1, 2))
    events += [
        event(-2, 1, time=at(hours=15) + timedelta(seconds=step)) for step in range(500)
    ]
    events += [event(None), event(5, time=None)]
    first, second, *others = sorted(
        collect_rows(account_scores(make_df(spark, events))), key=lambda row: -row[2]
    )
    assert {row[0]: row[3] for row in (first, second)} == {
        -1: "parallel_movies",
        -2: "burst_size",
    }
    assert len(others) == 200 and second[2] > 2 * others[0][2]


def test_most_active_recorded_account_has_high_anomaly_score(spark, recorded_data):
    pdf = to_pandas(unusual_account_scores(spark, recorded_data))
    assert np.isfinite(pdf.score).all()
    assert pdf.score.rank(pct=True)[pdf.event_count.idxmax()] > 0.95


def test_every_account_is_scored_even_without_valid_timestamps(spark, odd_data):
    events_df = read_history(spark, odd_data).union(
        make_df(spark, [event(1000, time="never")])
    )
    pdf = to_pandas(account_scores(events_df))
    assert np.isfinite(pdf.score).all()
    assert_rows(
        events_df.where("user_id IS NOT NULL").groupBy("user_id").count(),
        zip(pdf.user_id, pdf.event_count),
    )
