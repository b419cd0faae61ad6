from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from cinetally.plans.history import (
    DailyViews,
    EventHistory,
    UserStatistics,
    write_master_dataset,
)
from cinetally.schema import LINE_SCHEMA
from tests.support import (
    assert_rows,
    at,
    event,
    make_file_lines,
    make_df,
    get_executed_plan,
)


def test_master_dataset_keeps_most_frequent_variant_regardless_of_input_order(
    spark, settings
):
    events = [
        event(rating=1),
        event(rating=1),
        event(rating=5),
        event(event_id=""),
        event(8, event_id=None),
    ]
    for ordered_events in (events, events[::-1]):
        master_df = write_master_dataset(make_df(spark, ordered_events), settings)
        assert_rows(
            master_df.select("event_id", "rating", "copies", "variants"),
            [("e", 1, 3, 2), ("", None, 1, 1)],
        )
    assert_rows(
        spark.read.parquet(settings.table_folder("unidentified_events")).select(
            "user_id"
        ),
        [[8]],
    )


def test_master_dataset_aggregates_duplicates_of_skewed_event_id(
    spark, as_if_large, settings
):
    events = [event(user % 7) for user in range(71)] + [
        event(event_id=str(i)) for i in range(20)
    ]
    master_df = write_master_dataset(make_df(spark, events), settings).select(
        "event_id", "user_id", "copies", "variants"
    )
    assert_rows(master_df, [("e", 0, 71, 7), *[(str(i), 1, 1, 1) for i in range(20)]])


def test_snapshot_compacts_earlier_merges_and_accepts_later_merges(spark, settings):
    history = EventHistory(spark, settings)
    history.merge(
        make_df(
            spark,
            make_file_lines("a.json", [event(1, event_id="a"), event(2, event_id="b")]),
            LINE_SCHEMA,
        )
    )
    history.take_snapshot()
    assert "Join" not in get_executed_plan(history.read())
    history.merge(
        make_df(spark, make_file_lines("b.json", [event(3, event_id="b")]), LINE_SCHEMA)
    )
    assert_rows(
        history.read().select("event_id", "user_id", "outcome"),
        [("a", 1, "kept"), ("b", 3, "replaced")],
    )
    with pytest.raises(FileExistsError):
        history.create(make_df(spark, []))


def test_merge_is_idempotent_and_failed_merge_preserves_history(
    spark, settings, monkeypatch
):
    history = EventHistory(spark, settings)
    history.create(
        make_df(
            spark,
            [event(1, event_id="a"), event(2, event_id="a"), event(3, event_id=None)],
        )
    )
    lines = make_file_lines("z.json", [event(4, event_id="a"), event(6, event_id="b")])
    later_events = [
        event(5, event_id="a"),
        event(None, event_id="a"),
        event(7, event_id=None),
    ]
    lines += make_file_lines("a.json", later_events, at(hours=1))

    history.merge(make_df(spark, lines, LINE_SCHEMA))
    expected = [("a", None, "replaced"), ("b", 6, "inserted"), (None, 3, "kept")]
    assert_rows(history.read().select("event_id", "user_id", "outcome"), expected)
    history.merge(make_df(spark, lines, LINE_SCHEMA))
    assert_rows(history.set_aside().select("file_name", "line_no"), [("a.json", 3)])

    original_write = history.amendments.write
    error_col = raise_error("disk full").cast("int")
    monkeypatch.setattr(
        history.amendments,
        "write",
        lambda df, n: original_write(df.withColumn("rating", error_col), n),
    )
    with pytest.raises(Exception, match="disk full"):
        history.merge(
            make_df(
                spark, make_file_lines("c.json", [event(9, event_id="b")]), LINE_SCHEMA
            )
        )
    assert_rows(
        history.read().select("event_id", "user_id"), [row[:2] for row in expected]
    )


def test_batches_apply_exactly_once_and_rewrite_only_affected_users(spark, settings):
    user_stats = UserStatistics(spark, settings)
    user_stats.apply(
        make_df(
            spark, [event(1, duration=10), event(1, duration=20), event(2), event(None)]
        ),
        0,
    )
    batch_df = make_df(
        spark, [event(1, None, duration=60), event(3), event(None, duration=5)]
    )
    assert user_stats.apply(batch_df, 1)
    assert not UserStatistics(spark, settings).apply(batch_df, 1)
    with pytest.raises(ValueError, match="delivery 2 must"):
        user_stats.apply(batch_df, 3)
    assert_rows(
        user_stats.read(),
        [(1, 3, 2, 30.0), (2, 1, 1, None), (3, 1, 1, None), (None, 2, 2, 5.0)],
    )
    assert_rows(
        user_stats.log.read_versions().filter("batch_id = 0").select("user_id"), [[2]]
    )


def test_backfill_rewrites_only_partitions_with_late_views_and_is_idempotent(
    spark, settings
):
    existing = [
        event(event_id="a"),
        event(time=at(days=1), event_id="b"),
        event(movie=2, time=at(days=1), event_id="c"),
    ]
    late = [event(time=at(days=1), event_id="x")] * 2 + [
        event(movie=None, time=at(days=2), event_id="y")
    ]
    history_df = make_df(spark, existing)
    lines_df = make_df(
        spark, make_file_lines("late.json", [*existing, *late]), LINE_SCHEMA
    )
    daily_views = DailyViews(spark, settings)
    daily_views.create(history_df)
    unaffected_files = set(Path(daily_views.folder, "event_date=2025-03-10").iterdir())

    expected = [(10, 1, 1, 0), (11, 1, 2, 1), (11, 2, 1, 0), (12, None, 1, 1)]
    files = []
    for _ in range(2):
        daily_views.backfill(history_df, lines_df)
        files.append(set(Path(settings.storage_root).rglob("*")))
        assert_rows(
            daily_views.read(),
            [(date(2025, 3, day), *values) for day, *values in expected],
        )
    assert (
        set(Path(daily_views.folder, "event_date=2025-03-10").iterdir())
        == unaffected_files
        and files[0] == files[1]
    )


def test_backfill_preserves_late_views_from_earlier_uploads(spark, settings):
    existing, first_late, second_late = (event(event_id=event_id) for event_id in "abc")
    daily_views = DailyViews(spark, settings)
    daily_views.create(make_df(spark, [existing]))
    for history, upload in (
        ([existing], first_late),
        ([existing, first_late], second_late),
    ):
        daily_views.backfill(
            make_df(spark, history),
            make_df(spark, make_file_lines("late.json", [upload]), LINE_SCHEMA),
        )
    assert_rows(daily_views.read().select("view_count", "late_views"), [(3, 2)])
