"""Tests for streaming jobs, covering micro-batching, restarts, crash recovery and late events."""

import random
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cinetally.config import TimeSemantics, StreamSettings
from cinetally.equivalent_sql import get_job_sql
from cinetally.models import up_next
from cinetally.plans.history import UserStatistics, start_user_statistics
from cinetally.serving.store import ServingStore
from cinetally.serving.tables import (
    EVENT_DISTRIBUTION,
    MOVIE_VIEWS,
    STREAM_TABLES,
    USER_ACTIVITY,
)
from cinetally.serving.update_log import UpdateLog
from cinetally.sources.dataset import read_history
from cinetally.sources.topic import FolderTopic
from cinetally.streaming import ingest, monitors, playback, windows
from cinetally.streaming.runner import StreamJob, await_queries
from tests.odd_data import make_edge_case_messages
from tests.support import (
    NOON,
    as_json,
    assert_matches_sql,
    assert_rows,
    at,
    deliver,
    event,
    make_df,
    make_message,
    get_executed_plan,
)

KEYED_TABLES_BY_JOB = {
    playback.stream_viewing_sessions: (playback.start_sessions, playback.LIVE_SESSIONS),
    playback.stream_continue_watching: (
        playback.start_continue_watching,
        playback.CONTINUE_WATCHING,
    ),
    playback.stream_view_completions: (
        playback.start_view_completions,
        playback.VIEW_COMPLETIONS,
    ),
    monitors.stream_trending_movies: (
        monitors.start_trending_movies,
        monitors.TRENDING_MOVIES,
    ),
    ingest.stream_dedupe_events: (ingest.start_deduplication, ingest.UNIQUE_EVENTS),
}


@pytest.fixture
def scans(monkeypatch):
    """Capture the physical plans that micro-batches use to read stored rows."""
    plans = []
    original_read_touched = UpdateLog.read_touched

    def spy_read_touched(*args, **kwargs):
        df = original_read_touched(*args, **kwargs)
        if args[0].folder.uri in get_executed_plan(df):
            plans.append(get_executed_plan(df))
        return df

    monkeypatch.setattr(UpdateLog, "read_touched", spy_read_touched)
    return plans


def run(spark, settings, start_job, *payloads, arrived=NOON):
    """Publish the payloads to the topic and run a job until it has consumed them."""
    if payloads:
        start_offset = settings.topic.read(spark).count()
        deliver(
            settings.topic.folder,
            [
                make_message(offset, payload, arrived)
                for offset, payload in enumerate(payloads, start_offset)
            ],
        )
    queries = start_job(spark, settings)
    await_queries(*queries) if isinstance(queries, list) else await_queries(queries)
    return queries


def delete_last_commit(settings):
    """Delete each checkpoint's latest commit to simulate a crash between a batch's write and its commit."""
    for commits_dir in Path(settings.folder("progress")).glob("*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def run_with_crash_and_restart(spark, settings, start_job):
    """Process the edge-case messages out of order in three batches, simulating a crash and restart after the second."""
    settings = replace(settings, topic=replace(settings.topic, max_files_per_batch=1))
    messages = make_edge_case_messages()
    random.Random(1).shuffle(messages)
    deliver(settings.topic.folder, messages[0::3])
    deliver(settings.topic.folder, messages[1::3])
    run(spark, settings, start_job)
    delete_last_commit(settings)
    deliver(settings.topic.folder, messages[2::3])
    return run(spark, settings, start_job)


def test_alerts_are_unaffected_by_ordering_batching_and_crashes(
    spark, settings, odd_data, scans
):
    history_df = read_history(spark, odd_data)
    run_with_crash_and_restart(
        spark, settings, lambda *args: monitors.start_rating_alerts(*args, history_df)
    )
    assert_matches_sql(
        monitors.RATING_ALERTS.read(spark, settings),
        get_job_sql(monitors.stream_rating_alerts),
        odd_data,
    )
    assert scans and all("GreaterThanOrEqual(window_start" in plan for plan in scans)


def test_archiving_and_routing_write_messages_unchanged_exactly_once(spark, settings):
    run_with_crash_and_restart(
        spark,
        settings,
        lambda *args: [ingest.start_archiving(*args), ingest.start_routing(*args)],
    )
    messages = make_edge_case_messages()
    for output in (ingest.TOPIC_ARCHIVE, ingest.ROUTED_MESSAGES):
        assert_rows(
            output.read(spark, settings).select(*messages[0]),
            [tuple(message.values()) for message in messages],
        )
    assert Path(
        settings.table_folder("topic_archive"), "date=2025-03-30", "hour=20"
    ).is_dir()


def test_job_fails_on_write_error_and_recovers_on_restart(spark, settings):
    class FailingStore(ServingStore):
        def update(self, table, rows, batch_id):
            if table is USER_ACTIVITY:
                raise OSError("storage is down")
            super().update(table, rows, batch_id)

    with pytest.raises(StreamingQueryException, match="storage is down"):
        run(
            spark,
            settings,
            partial(windows.start_window_tables, store=FailingStore(spark, settings)),
            event(rating=3),
        )
    run(spark, settings, windows.start_window_tables)
    for table in STREAM_TABLES:
        assert_rows(
            ServingStore(spark, settings).read(table.name).select(table.count_column),
            [[1]],
        )


def test_running_job_updates_tables_with_one_file_per_small_batch(spark, settings):
    query = windows.start_window_tables(
        spark, replace(settings, stream=StreamSettings(trigger_seconds=1))
    )
    try:
        for num_batches in (1, 2):
            deliver(
                settings.topic.folder,
                [
                    make_message(100 * num_batches + user, event(user))
                    for user in range(40)
                ],
            )
            query.processAllAvailable()
            activity_df = ServingStore(spark, settings).read(USER_ACTIVITY.name)
            assert_rows(
                activity_df.select("user_id", "activity_count"),
                [(user, num_batches) for user in range(40)],
            )
            assert len(activity_df.inputFiles()) == num_batches
    finally:
        query.stop()


def test_query_failure_stops_other_queries(spark, settings):
    def fail_batch(batch_df, batch_id):
        raise OSError("storage is down")

    long_running_settings = replace(settings, stream=StreamSettings(trigger_seconds=1))
    deliver(settings.topic.folder, [make_message(0, event())])
    failing_job = StreamJob(spark, long_running_settings, "failing")
    queries = [
        ingest.start_decoding(spark, long_running_settings),
        failing_job.on_each_batch(failing_job.messages(), fail_batch),
    ]
    with pytest.raises(StreamingQueryException, match="storage is down"):
        await_queries(*queries)
    assert not any(query.isActive for query in queries)


def test_future_dated_event_does_not_cause_late_events_to_be_dropped(
    spark, settings, scans
):
    settings = replace(
        settings, stream=StreamSettings(drain=True, clock=TimeSemantics.EVENT)
    )
    start_job = partial(windows.start_window_tables, tables=[MOVIE_VIEWS])
    future_time = at(days=3650)
    late_time = at(days=-30)
    run(
        spark,
        settings,
        start_job,
        event(time=future_time),
        event(time=late_time),
        event(),
    )
    for _ in range(2):
        query = run(spark, settings, start_job, event(), event(time=late_time))
    views_df = (
        ServingStore(spark, settings)
        .read(MOVIE_VIEWS.name)
        .select("window_start", "view_count")
    )
    assert_rows(views_df, [(future_time, 1), (late_time, 3), (NOON, 3)])
    assert not query.lastProgress.stateOperators
    assert len(scans) == 2 and all(
        "GreaterThanOrEqual(window_end" in plan for plan in scans
    )


def test_processing_time_window_updates_are_not_double_counted(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(F, "current_timestamp", lambda: lit(NOON))
    settings = replace(
        settings, stream=StreamSettings(drain=True, clock=TimeSemantics.PROCESSING)
    )
    for arrived in (at(days=1), at(days=2), at(days=3)):
        start_job = partial(windows.start_window_tables, tables=[EVENT_DISTRIBUTION])
        run(spark, settings, start_job, event(time="never"), None, arrived=arrived)
    stored_df = ServingStore(spark, settings).log(EVENT_DISTRIBUTION).read_versions()
    assert_rows(
        stored_df.drop("window_end", "batch_id"),
        [(NOON, "view", 3, 3), (NOON, None, 3, 3)],
    )


def test_replay_is_split_by_max_bytes_per_batch(spark, settings):
    settings = replace(settings, topic=replace(settings.topic, max_bytes_per_batch=1))
    for offset in range(3):
        deliver(settings.topic.folder, [make_message(offset, event())])
    query = run(spark, settings, ingest.start_decoding)
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1, 1]


def test_closed_windows_are_final_and_future_dated_events_do_not_close_windows(
    spark, settings
):
    start_job = monitors.start_closed_windows
    arrived = at(hours=1)
    run(
        spark,
        settings,
        start_job,
        *[event(time=at(minutes=minutes)) for minutes in (0, 1, 11, 9999)],
        arrived=arrived,
    )
    first_window = (NOON, at(minutes=1), "view", 1)
    assert_rows(monitors.CLOSED_WINDOWS.read(spark, settings), [first_window])
    query = run(
        spark,
        settings,
        start_job,
        *[event(time=at(minutes=minutes)) for minutes in (0, 1, 12)],
        arrived=arrived,
    )
    assert_rows(
        monitors.CLOSED_WINDOWS.read(spark, settings),
        [first_window, (at(minutes=1), at(minutes=2), "view", 2)],
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_alert_is_raised_at_exactly_one_star_deviation_and_retracted_below_it(
    spark, settings
):
    history_df = make_df(spark, [event(rating=rating) for rating in (1, 2, 2) * 4])

    def start_job(*args):
        return monitors.start_rating_alerts(*args, history_df)

    run(spark, settings, start_job, event(rating=2), event(rating=3), event(rating=3))
    assert 8 / 3 - 5 / 3 < 1
    assert_rows(
        monitors.RATING_ALERTS.read(spark, settings), [(NOON, 1, 8 / 3, 3, 5 / 3)]
    )
    run(spark, settings, start_job, event(rating=2))
    assert_rows(monitors.RATING_ALERTS.read(spark, settings), [])


def test_alerts_include_ratings_received_before_baseline_exists(spark, settings):
    for history in ([], [event(rating=1)] * 11):
        start_job = partial(
            monitors.start_rating_alerts, history=make_df(spark, history)
        )
        run(spark, settings, start_job, event(rating=5), event(rating=5))
    assert_rows(monitors.RATING_ALERTS.read(spark, settings), [(NOON, 1, 5.0, 4, 1.0)])


def test_hourly_users_are_not_double_counted_after_restart(spark, settings):
    run(
        spark,
        settings,
        monitors.start_hourly_users,
        *[event(user) for user in range(2000)],
        event(None),
    )
    run(
        spark,
        settings,
        monitors.start_hourly_users,
        *[event(user) for user in range(1000, 3000)],
    )
    [row] = monitors.HOURLY_USERS.read(spark, settings).collect()
    assert row.event_count == 4000 and row.active_users == pytest.approx(3000, rel=0.05)


def test_late_event_merges_two_sessions_at_exact_gap_boundary(spark, settings):
    run(
        spark,
        settings,
        playback.start_sessions,
        *[event(time=at(minutes=minutes)) for minutes in (-50, -30, 30, 99)],
    )
    run(
        spark,
        settings,
        playback.start_sessions,
        event(kind="pause"),
        arrived=at(days=400),
    )
    expected = [
        (1, at(minutes=-50), at(minutes=30), 4, 3),
        (1, at(minutes=99), at(minutes=99), 1, 1),
    ]
    assert_rows(playback.LIVE_SESSIONS.read(spark, settings), expected)


def test_view_keeps_completion_outside_later_batch_time_range(spark, settings):
    start_job = playback.start_view_completions
    run(spark, settings, start_job, event(), event(kind="complete", time=at(hours=4)))
    run(spark, settings, start_job, event(time=at(hours=-3)))
    matches_df = playback.VIEW_COMPLETIONS.read(spark, settings).select(
        "view_time", "complete_time"
    )
    assert_rows(matches_df, [(NOON, at(hours=4)), (at(hours=-3), None)])


def test_user_totals_count_history_and_replayed_batch_once(spark, settings, scans):
    start_job = partial(
        start_user_statistics, history=make_df(spark, [event(duration=30)])
    )
    run(spark, settings, start_job, event(duration=60))
    delete_last_commit(settings)
    run(spark, settings, start_job, event(2))
    assert_rows(
        UserStatistics(spark, settings).read(), [(1, 2, 2, 45.0), (2, 1, 1, None)]
    )
    assert not scans


def test_messages_without_event_id_are_quarantined(spark, settings):
    query = run(
        spark,
        settings,
        ingest.start_deduplication,
        event(),
        event(),
        event(event_id=None),
        None,
        None,
    )
    assert query.lastProgress.numInputRows == 5
    assert ingest.UNIQUE_EVENTS.read(spark, settings).count() == 1
    assert_rows(
        ingest.UNIDENTIFIED_MESSAGES.read(spark, settings).select("msg_offset"),
        [[2], [3], [4]],
    )


def test_new_job_skips_backlog_and_restarted_job_resumes_from_checkpoint(
    spark, settings
):
    from_latest = replace(settings, topic=FolderTopic(settings.topic.folder))
    run(spark, from_latest, ingest.start_offset_accounting, event(), event())
    assert_rows(ingest.CONSUMED_OFFSETS.read(spark, settings), [])
    deliver(
        settings.topic.folder,
        [
            make_message(2, None),
            make_message(7, event()),
            make_message(0, event(), partition=1),
        ],
    )
    run(spark, from_latest, ingest.start_offset_accounting)
    assert_rows(
        ingest.CONSUMED_OFFSETS.read(spark, settings), [(0, 2, 2, 7), (1, 1, 0, 0)]
    )


def test_checkpoint_takes_precedence_over_changed_starting_offsets(spark, settings):
    run(spark, settings, ingest.start_offset_accounting, event())
    run(
        spark,
        replace(settings, topic=FolderTopic(settings.topic.folder)),
        ingest.start_offset_accounting,
        event(),
    )
    assert_rows(ingest.CONSUMED_OFFSETS.read(spark, settings), [(0, 2, 0, 1)])


def test_file_stream_loads_each_file_once(spark, settings):
    landing_dir = Path(settings.landing_folder)
    for name in ("c1/events.json", "c 2/events.json"):
        (landing_dir / name).parent.mkdir(parents=True)
        (landing_dir / name).write_text(as_json(event()) + "\n\n")
        query = run(spark, settings, ingest.start_file_loading)
        assert sum(progress.numInputRows for progress in query.recentProgress) == 1
    loaded_df = ingest.LANDED_EVENTS.read(spark, settings)
    assert_rows(
        loaded_df.select("source_file"), [["c1/events.json"], ["c 2/events.json"]]
    )
    assert_rows(
        ingest.load_stats_by_date(spark, settings), [(NOON.date(), 2, 2, NOON, NOON)]
    )


def test_each_view_gets_recommendations_exactly_once_after_crash(spark, settings):
    sequences = [(1, 2), (1, 2), (3, 1), (4,), (4,), (4,), (4,)]
    history = [
        event(user, movie, time=at(hours=i))
        for user, movies in enumerate(sequences)
        for i, movie in enumerate(movies)
    ]
    up_next.train_up_next(make_df(spark, history), settings)
    run(
        spark,
        settings,
        up_next.start_up_next,
        event(99, 1),
        event(None),
        event(kind="pause"),
    )
    delete_last_commit(settings)
    run(spark, settings, up_next.start_up_next, event(99, 77))
    assert_rows(
        up_next.UP_NEXT.read(spark, settings),
        [(0, 0, 99, 1, [2, 3, 4]), (0, 3, 99, 77, [4, 1, 2, 3])],
    )
