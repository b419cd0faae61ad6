"""Tests for the physical plan properties that determine how a job scales."""

import re

import pytest

from cinetally.operators.summaries import aggregate_tables
from cinetally.plans import batch, engagement, layers, movies, quality, traffic
from cinetally.plans.audiences import co_viewed_movies
from cinetally.serving.tables import BATCH_TABLES
from cinetally.sources.dataset import read_history
from tests.support import get_executed_plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_data):
    plan = get_executed_plan(batch.batch_popular_movies(spark, odd_data))
    assert (
        "EqualTo(event_type,view)" in plan
        and "ReadSchema: struct<movie_id:int,event_type:string>" in plan
    )


def test_batch_tables_share_one_scan_and_one_shuffle(spark, odd_data):
    plan = get_executed_plan(
        aggregate_tables(read_history(spark, odd_data), BATCH_TABLES)
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (
        1,
        1,
    ) and "partial_count" in plan


def test_co_viewed_movies_applies_window_group_limit_before_shuffle(spark, odd_data):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(co_viewed_movies(spark, odd_data)),
    )


@pytest.mark.parametrize(
    "job",
    [
        engagement.cohort_retention,
        engagement.daily_active_users,
        engagement.event_transitions,
        engagement.pause_resume_gaps,
        engagement.viewing_sessions,
        movies.current_movie_ratings,
        movies.movie_view_anomalies,
        quality.daily_quality_report,
        traffic.activity_cube,
        traffic.hourly_load_trend,
        traffic.peak_concurrent_playbacks,
    ],
    ids=lambda job: job.__name__,
)
def test_reports_scan_and_parse_once_without_joins_or_python_udfs(spark, odd_data, job):
    plan = get_executed_plan(job(spark, odd_data))
    # Strip final aggregates: they repeat the partial aggregate's expressions without evaluating them.
    stripped_plan = re.sub(r"HashAggregate(?!.*partial_).*", "", plan)
    assert plan.count("FileScan") == 1 and stripped_plan.count("T00:00:00Z") == 1
    assert not re.search("Join|Python|SinglePartition", plan)


def test_message_json_is_parsed_once_across_multiple_filters(spark, odd_data):
    assert (
        get_executed_plan(layers.reconcile_layers(spark, odd_data)).count("from_json")
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        engagement.viewing_sessions,
        engagement.user_event_bursts,
        traffic.peak_concurrent_playbacks,
    ],
    ids=lambda job: job.__name__,
)
def test_sequence_report_shuffles_once_without_hot_keys(spark, odd_data, job):
    plan = get_executed_plan(job(spark, odd_data))
    assert plan.count("Exchange hashpartitioning") == 1 and not re.search(
        "Python|SinglePartition", plan
    )


def test_utc_session_parses_timestamps_with_plain_cast(spark, in_utc, odd_data):
    assert not re.search(
        "RLIKE|concat", get_executed_plan(batch.batch_hourly_stats(spark, odd_data))
    )
