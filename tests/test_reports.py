"""Boundary tests for the reports, using synthetic events and hand-computed expected rows."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from cinetally.periods import Period
from cinetally.plans import (
    batch,
    engagement,
    layers,
    movies,
    quality,
    topic_health,
    traffic,
    watch_time,
)
from tests.support import (
    NOON,
    assert_rows,
    at,
    event,
    make_file_lines,
    make_message,
    write_dataset,
)

ONE_MICROSECOND = timedelta(microseconds=1)
MIDNIGHT = at(hours=12)


def day(offset: int) -> date:
    return NOON.date() + timedelta(days=offset)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on a dataset built from the given events, lines and messages."""

    def run_job(job, events=(), lines=(), messages=(), **options):
        return job(spark, write_dataset(tmp_path, events, lines, messages), **options)

    return run_job


def test_session_continues_after_gap_of_exactly_thirty_minutes(run):
    second_time = at(minutes=30)
    third_time = at(minutes=60) + ONE_MICROSECOND
    events = [
        event(),
        event(),
        event(1, 2, "pause", second_time),
        event(1, None, time=third_time),
        event(None),
    ]
    assert_rows(
        run(engagement.viewing_sessions, events),
        [(1, NOON, second_time, 3, 2, 2), (1, third_time, third_time, 1, 1, 0)],
    )


def test_burst_requires_twenty_distinct_events_in_under_sixty_seconds(run):
    events = [
        event(user, time=at(seconds=30 + i)) for user in (1, 2, 3) for i in range(19)
    ]
    events += [
        event(1, time=at(seconds=90) - ONE_MICROSECOND),
        event(2, time=at(seconds=90)),
        event(3, time=at(seconds=30)),
    ]
    events.append(event(1, time=at(days=1)))
    assert_rows(
        run(engagement.user_event_bursts, events), [(1, 20, at(seconds=30), 21)]
    )


def test_funnel_counts_simultaneous_steps_but_not_out_of_order_steps(run):
    events = [event(user) for user in range(4)] + [
        event(0, kind="complete", rating=9),
        event(9, kind="complete"),
    ]
    events += [
        event(1, kind="complete", time=NOON - ONE_MICROSECOND),
        event(2, kind="complete", time=at(hours=9)),
    ]
    events.append(event(2, kind="rating", time=at(hours=9) - ONE_MICROSECOND, rating=5))
    assert_rows(run(engagement.movie_completion_funnel, events), [(1, 4, 2, 1, 0.5)])


def test_pause_counts_as_resumed_only_if_next_event_is_resume(run):
    steps = [
        ("pause", 0),
        ("resume", 0),
        ("pause", 5),
        ("pause", 6),
        ("pause", 6),
        ("rating", 7),
        ("resume", 8.5),
    ]
    events = [
        event(kind=event_type, time=at(seconds=seconds))
        for event_type, seconds in steps
    ] + [event(1, 2, "pause")]
    assert_rows(
        run(engagement.pause_resume_gaps, events),
        [(1, 3, 2, 1.25, 2.5), (2, 1, 0, None, None)],
    )


def test_transitions_break_timestamp_ties_by_playback_order(run):
    events = [
        event(kind="rating"),
        event(kind="complete"),
        event(),
        event(),
        event(2),
        event(2, kind="seek"),
    ]
    transitions = [
        ("view", "complete", 1, 0.5),
        ("view", "end", 1, 0.5),
        ("complete", "rating", 1, 1.0),
    ]
    assert_rows(
        run(engagement.event_transitions, events),
        [*transitions, ("rating", "end", 1, 1.0)],
    )


@pytest.mark.parametrize("size", ["spark", "as_if_large"])
def test_playback_ends_on_completion_new_view_or_gap_over_four_hours(
    run, request, size
):
    request.getfixturevalue(size)
    steps = [
        ("pause", -1),
        ("view", 0),
        ("pause", 0),
        ("pause", 1),
        ("resume", 2),
        ("complete", 6),
        ("resume", 7),
    ]
    steps += [
        ("view", 8),
        ("view", 8),
        ("view", 9),
        ("pause", 10),
        ("complete", 14.001),
    ]
    events = [event(kind=event_type, time=at(hours=hour)) for event_type, hour in steps]
    expected = [(0, 6, True, 4, 2), (8, 8, False, 0, 0), (9, 10, False, 1, 0)]
    assert_rows(
        run(watch_time.playback_watch_time_job, events),
        [
            (
                1,
                1,
                at(hours=start),
                at(hours=end),
                completed,
                3600.0 * watched,
                3600.0 * paused,
            )
            for start, end, completed, watched, paused in expected
        ],
    )


def test_weekly_active_users_use_seven_day_window_within_period(run):
    events = [
        event(1),
        event(2, time=at(hours=-12) - ONE_MICROSECOND),
        event(2, time=MIDNIGHT),
        event(2, time=at(days=2)),
    ]
    counts = [
        (1, 1, 1),
        (1, 2, 1),
        (1, 2, 0),
        *[(0, 2, 0)] * 4,
        (0, 1, 0),
        (0, 1, 0),
        (0, 0, 0),
    ]
    result = run(engagement.daily_active_users, events, period=Period(day(0), day(9)))
    assert_rows(
        result,
        [
            (day(day_offset), *user_counts)
            for day_offset, user_counts in enumerate(counts)
        ],
    )


def test_retention_includes_every_day_through_period_end(run):
    events = [
        event(1),
        event(2),
        event(1, time=at(days=2)),
        event(2, kind="pause", time=at(days=1)),
    ]
    events += [
        event(3, time=at(days=-1)),
        event(3, time=at(days=2)),
        event(3, time=at(days=3)),
    ]
    assert_rows(
        run(engagement.cohort_retention, events, period=Period(day(0), day(2))),
        [
            (day(0), 0, 2, 2, 1.0),
            (day(0), 1, 2, 0, 0.0),
            (day(0), 2, 2, 1, 0.5),
            (day(2), 0, 1, 1, 1.0),
        ],
    )


def test_current_rating_is_latest_valid_rating_with_highest_as_tiebreaker(run):
    events = [
        event(1, rating=5),
        event(1, time=at(hours=1), rating=1),
        event(1, time=at(hours=2), rating=6),
    ]
    events += [
        event(2, rating=2),
        event(2, rating=4),
        event(2, time=None, rating=5),
        event(3, time=None, rating=1),
    ]
    assert_rows(
        run(movies.current_movie_ratings, [*events, event(4, rating=0)]),
        [(1, 3, 2.0, 2, 0, 0, 1, 0)],
    )


def test_chart_lists_top_twenty_and_includes_previous_day_rank_outside_top_twenty(run):
    events = [event(movie=movie) for movie in range(1, 26)]
    events += [event(movie=21, time=MIDNIGHT), event(movie=21, time=at(days=3))]
    first_day_rows = [(day(0), rank, rank, 1, 1 / 25, None) for rank in range(1, 21)]
    later_rows = [(day(1), 1, 21, 1, 1.0, 21), (day(3), 1, 21, 1, 1.0, None)]
    assert_rows(run(movies.daily_movie_chart, events), first_day_rows + later_rows)


def test_anomaly_requires_absolute_z_score_above_three_against_previous_week(run):
    daily_views = {
        1: [0] * 7 + [3],
        2: [0] * 7 + [4],
        3: [3] * 7 + [0],
        4: [4] * 7 + [0],
        5: [7, *[0] * 6, 8],
    }
    events = [
        event(movie=movie, time=at(days=day_offset))
        for movie, counts in daily_views.items()
        for day_offset, count in enumerate(counts)
        for _ in range(count)
    ]
    result = run(movies.movie_view_anomalies, events, period=Period(day(0), day(7)))
    assert_rows(result, [(2, day(7), 4, 0.0, 4.0), (4, day(7), 0, 4.0, -4.0)])


def test_valid_duration_and_rating_ranges_are_inclusive(run):
    valid = [event(duration=30, rating=1), event(duration=7200, rating=5)]
    invalid = [
        event(kind="View", duration=29, rating=6),
        event(None, duration=7201),
        event(1, None, rating=0),
    ]
    all_null = [event(None, None, None, None, event_id=None)] * 2
    result = run(quality.daily_quality_report, [*valid, valid[0], *invalid, *all_null])
    assert_rows(
        result, [(day(0), 6, 1, 0, 1, 1, 1, 2, 2), (None, 2, 1, 2, 2, 2, 2, 0, 0)]
    )


def test_cube_includes_all_subtotals_with_distinct_user_counts(run):
    sunday = at(hours=-12) - ONE_MICROSECOND
    events = [
        event(duration=10),
        event(kind=None, time=sunday, duration=30),
        event(None, time="never"),
    ]
    cells = [(1, 12, "view", 10.0), (7, 23, "other", 30.0)]
    expected = [
        (weekday, hour, event_type, 1, 1, cell[3])
        for cell in cells
        for weekday in (cell[0], None)
        for hour in (cell[1], None)
        for event_type in (cell[2], None)
        if (weekday, hour, event_type) != (None, None, None)
    ]
    assert_rows(
        run(traffic.activity_cube, events), [*expected, (None, None, None, 2, 1, 20.0)]
    )


def test_load_trend_requires_full_day_and_week_lookbacks(run):
    start = at(hours=-12)
    events = [event(time=start)] * 12 + [
        event(time=start - ONE_MICROSECOND),
        event(kind="seek", time=start),
    ]
    trend_df = run(traffic.hourly_load_trend, events, period=Period(day(0), day(7)))
    expected = {
        0: (12, None, None),
        22: (0, None, None),
        23: (0, 0.5, None),
        24: (0, 0.0, None),
        168: (0, 0.0, 12),
    }
    rows = [
        ("view", start + timedelta(hours=hour), *values)
        for hour, values in expected.items()
    ]
    assert trend_df.count() == 5 * 8 * 24
    assert_rows(
        trend_df.filter("event_type = 'view'").filter(
            col("hour_start").isin([row[1] for row in rows])
        ),
        rows,
    )


def test_event_at_cutoff_belongs_to_live_layer(run):
    shared_events = [
        event(time=MIDNIGHT - ONE_MICROSECOND, rating=1),
        event(time=MIDNIGHT, rating=4),
        event(movie=None, time=MIDNIGHT),
    ]
    messages = [
        make_message(offset, payload)
        for offset, payload in enumerate([*shared_events, shared_events[1]])
    ]
    result = run(
        layers.merged_movie_stats,
        [*shared_events, event(movie=None)],
        messages=messages,
        cutoff=MIDNIGHT,
    )
    assert_rows(result, [(1, 1, 2, 3, 3, 3.0), (None, 1, 1, 2, 0, None)])


def test_rollup_averages_are_weighted_by_rating_count(run):
    ratings = [
        (NOON, 1),
        (at(minutes=5) - ONE_MICROSECOND, 1),
        (at(minutes=5), 4),
        (at(hours=1), 10),
    ]
    messages = [
        make_message(offset, event(time=time, rating=rating))
        for offset, (time, rating) in enumerate(ratings)
    ]
    hourly_rows = [("hour", NOON, 1, 2.0, 3, 2), ("hour", at(hours=1), 1, 10.0, 1, 1)]
    assert_rows(
        run(layers.rollup_rating_windows, messages=messages),
        [*hourly_rows, ("day", at(hours=-12), 1, 4.0, 4, 3)],
    )


def test_computes_batch_tables_from_archive(run):
    payloads = [event(duration=30, rating=2), event(kind="pause", rating=5), b"\xff"]
    messages = [
        make_message(offset, payload) for offset, payload in enumerate(payloads)
    ]
    expected = {
        "batch_user_stats": [(1, 2, 2, 30.0), (None, 1, 0, None)],
        "batch_popular_movies": [(1, 1, None, None)],
        "batch_ratings_stats": [(1, 2, None, 3.5)],
        "batch_hourly_stats": [(12, 2, None, None), (None, 1, None, None)],
    }
    result = run(batch.archive_statistics_job, messages=messages)
    assert_rows(
        result, [(name, *row) for name, rows in expected.items() for row in rows]
    )


def test_field_drift_distinguishes_types_and_case_and_skips_malformed_payloads(run):
    payloads = [
        '{"rating": "7", "Rating": 7}',
        '{"rating": "", "more": {"rating": 1}}',
        '{"rating": null}',
        '{"x": 1',
    ]
    messages = [
        make_message(offset, payload, at(hours=offset))
        for offset, payload in enumerate(payloads)
    ]
    field_stats = [
        ("rating", "string", 2, 0, 1, True),
        ("rating", "null", 1, 2, 2, True),
    ]
    field_stats += [
        ("Rating", "number", 1, 0, 0, False),
        ("more", "object", 1, 1, 1, False),
    ]
    expected = [
        (*field, at(hours=first), at(hours=last), declared)
        for *field, first, last, declared in field_stats
    ]
    assert_rows(run(topic_health.payload_field_drift, messages=messages), expected)


def test_offset_gaps_are_detected_per_partition(run):
    messages = [
        make_message(offset, None, at(seconds=-i))
        for i, offset in enumerate([5, 6, 8, 2**40])
    ]
    result = run(
        topic_health.topic_offset_gaps,
        messages=[*messages, make_message(7, None, partition=1)],
    )
    first_time, second_time, third_time = (at(seconds=-i) for i in (1, 2, 3))
    assert_rows(
        result,
        [
            (0, 7, 7, 1, first_time, second_time),
            (0, 9, 2**40 - 1, 2**40 - 9, second_time, third_time),
        ],
    )


def test_outage_requires_over_five_minutes_without_messages_in_any_partition(run):
    arrivals = [NOON, at(minutes=5), at(minutes=10), at(minutes=15) + ONE_MICROSECOND]
    messages = [
        make_message(offset, None, time, partition=offset % 2)
        for offset, time in enumerate(arrivals)
    ]
    assert_rows(
        run(topic_health.topic_outages, messages=messages),
        [(*arrivals[2:], 300.000001)],
    )


def test_message_key_must_match_user_id_exactly(run):
    keyed_payloads = [
        (b"7", event(7)),
        (b"07", event(7)),
        (None, event(7)),
        (None, event(None)),
        (b"7", None),
    ]
    messages = [
        make_message(offset, payload) | {"msg_key": key}
        for offset, (key, payload) in enumerate(keyed_payloads)
    ]
    assert_rows(
        run(topic_health.message_key_audit, messages=messages), [(0, 5, 3, 1, 1)]
    )


def test_duplicate_upload_requires_same_lines_in_same_order(run):
    earlier = datetime(2025, 3, 1, tzinfo=UTC)
    lines = make_file_lines("z", "aab", earlier) + make_file_lines("again", "aab")
    lines += make_file_lines("mixed", "aba") + make_file_lines("b", "b")
    assert_rows(run(quality.repeated_uploads, lines=lines), [("again", NOON, 3, "z")])
