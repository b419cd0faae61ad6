"""Tests for setup, the batch job and dashboard queries on the serving tables. Malformed lines are synthetic."""

import logging
from dataclasses import replace
from datetime import timedelta

import pytest

from cinetally.plans.batch import rebuild_batch_tables, run_batch
from cinetally.plans.layers import merge_movie_stats
from cinetally.plans.quality import validate_lines
from cinetally.schema import LINE_SCHEMA
from cinetally.serving.store import ServingStore
from cinetally.serving.tables import MOVIE_VIEWS, POPULAR_MOVIES
from tests.support import (
    assert_rows,
    at,
    deliver,
    event,
    make_file_lines,
    make_df,
    table,
)

INPUT_LINES = make_file_lines(
    "a.json",
    [
        event(1, 5, duration=30, rating=4),
        event(1, 5, duration=61),
        event(1, 5, "VIEW", rating=9),
        "",
        "not json",
    ],
)
EXPECTED_BATCH_ROWS = {
    "batch_user_stats": [(1, 3, 3, 45.5), (None, 1, 0, None)],
    "batch_popular_movies": [(5, 2)],
    "batch_ratings_stats": [(5, 6.5, 2)],
    "batch_hourly_stats": [(12, 3), (None, 1)],
}


def store_views(store, batch_id, *windows):
    rows = [
        (start, start + timedelta(minutes=1), movie, views)
        for start, movie, views in windows
    ]
    store.update(
        MOVIE_VIEWS, table(store.spark, rows, MOVIE_VIEWS.schema.toDDL()), batch_id
    )


@pytest.mark.parametrize(
    "content", [None, "", "\n \t\n"], ids=["missing", "empty", "blank"]
)
def test_batch_job_logs_empty_input_and_leaves_tables_unchanged(
    spark, settings, tmp_path, caplog, content
):
    store = ServingStore(spark, settings)
    rebuild_batch_tables(make_df(spark, [event()]), store, [POPULAR_MOVIES])
    if content is not None:
        (tmp_path / "drop").mkdir()
        (tmp_path / "drop" / "a.json").write_text(content)
    assert run_batch(spark, replace(settings, landing=str(tmp_path / "drop"))) == 0
    assert "stay as they are" in caplog.text
    assert_rows(store.read(POPULAR_MOVIES.name), [(1, 1)])


def test_rejects_cutoff_not_aligned_to_window_boundary(spark, settings):
    with pytest.raises(ValueError, match="5-minute window"):
        merge_movie_stats(ServingStore(spark, settings), at(minutes=2))


def test_validation_accepts_valid_events_and_quarantines_invalid_lines(spark, settings):
    lines = make_file_lines(
        "a.json", [event(3, rating=5), " ", "oops", event(rating=4.5), "{}"]
    )
    validated_df, verdict_counts = validate_lines(
        make_df(spark, lines, LINE_SCHEMA), settings
    )
    expected_verdicts = ("ok", "blank", "unreadable", "bad_rating", "bad_event_id")
    assert {
        verdict: count for verdict, count in verdict_counts.items() if count
    } == dict.fromkeys(expected_verdicts, 1)
    assert_rows(
        validated_df.filter("status = 'accepted'").select(
            "user_id", "rating", "line_text"
        ),
        [(3, 5, None)],
    )
    assert_rows(
        validated_df.filter("status = 'quarantined'").select(
            "file_name", "line_no", "line_text", "verdict"
        ),
        [
            ("a.json", line["line_no"], line["line_text"], verdict)
            for line, verdict in zip(lines[2:], expected_verdicts[2:])
        ],
    )
