"""Compare sketch estimates with exact results on a history large enough to force the sketches into estimation mode."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from cinetally.periods import REPORT_PERIOD
from cinetally.plans.sketches import (
    approx_duration_quantiles,
    approx_hot_keys,
    approx_movie_reach,
    approx_rolling_reach,
)
from tests.support import at, event, collect_rows, write_dataset


@pytest.fixture(scope="module")
def events():
    rng = random.Random(1)

    def make_random_event():
        user = rng.choice(
            [
                rng.randrange(10**5),
                rng.randrange(10**5),
                int(rng.paretovariate(0.7)) % 999,
            ]
        )
        duration = rng.choice(
            [None, int(rng.expovariate(1 / 900)), rng.randint(-50, 7200)]
        )
        return event(
            user,
            int(rng.paretovariate(1)),
            "view",
            at(days=rng.randrange(-9, 23)),
            duration,
        )

    edge_cases = [
        event(None),
        event(movie=None),
        event(kind="pause", duration=2**31 - 1),
        event(movie=-4, time=at(days=-20)),
    ]
    return [make_random_event() for _ in range(40_000)] + edge_cases * 100


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, events):
    return write_dataset(tmp_path_factory.mktemp("sketches"), events)


def views(events):
    return [
        row
        for row in events
        if row["event_type"] == "view" and None not in (row["user_id"], row["movie_id"])
    ]


def assert_reach(result, viewers_by_key):
    actual = {
        tuple(key): (view_count, viewer_count)
        for *key, view_count, viewer_count in collect_rows(result)
    }
    assert actual.keys() == viewers_by_key.keys()
    for key, users in viewers_by_key.items():
        view_count, viewer_count = actual[key]
        assert view_count == len(users) and 1 <= viewer_count <= view_count
        assert viewer_count == pytest.approx(len(set(users)), rel=0.05, abs=2)


def test_reach_is_within_five_percent(spark, data_dir, events):
    viewers = defaultdict(list)
    for view in views(events):
        viewers[view["movie_id"],].append(view["user_id"])
    assert_reach(approx_movie_reach(spark, data_dir), viewers)


def test_rolling_reach_counts_returning_viewer_once(spark, data_dir, events):
    viewers = defaultdict(list)
    for view in views(events):
        event_date = datetime.fromisoformat(view["event_time"]).date()
        for window_end in (event_date + timedelta(days) for days in range(7)):
            if (
                REPORT_PERIOD.first_day <= event_date
                and window_end <= REPORT_PERIOD.last_day
            ):
                viewers[view["movie_id"], window_end].append(view["user_id"])
    assert_reach(approx_rolling_reach(spark, data_dir), viewers)


def test_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, data_dir, events
):
    durations = defaultdict(list)
    for row in events:
        if None not in (row["movie_id"], row["duration"]):
            durations[row["movie_id"]].append(row["duration"])
    actual = collect_rows(approx_duration_quantiles(spark, data_dir))
    assert {movie: count for movie, count, *_ in actual} == {
        movie: len(values) for movie, values in durations.items()
    }
    for movie, count, *estimates in actual:
        sorted_durations = sorted(durations[movie])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.01) * count)
            max_rank = math.ceil((quantile + 0.01) * count)
            assert estimate in sorted_durations[max(min_rank - 1, 0) : max_rank]


def test_hot_keys_include_all_heavy_hitters_and_exclude_infrequent_ids(
    spark, data_dir, events
):
    actual = collect_rows(approx_hot_keys(spark, data_dir))
    for dimension in ("user", "movie"):
        exact = Counter(
            row[f"{dimension}_id"]
            for row in events
            if row[f"{dimension}_id"] is not None
        )
        total = exact.total()
        reported = {
            key: (count, reported_total)
            for key_type, key, count, reported_total in actual
            if key_type == dimension
        }
        assert {
            key for key, count in exact.items() if count >= 0.002 * total
        } <= reported.keys()
        for key, (count, reported_total) in reported.items():
            assert (
                reported_total == total
                and exact[key] >= 0.001 * total
                and abs(count - exact[key]) <= 0.001 * total
            )
