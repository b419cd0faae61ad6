"""Tests that serving table writes are atomic for readers in any process. All rows are synthetic."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from cinetally.plans.handover import LayeredViews
from cinetally.serving.store import ServingStore
from cinetally.serving.tables import MOVIE_VIEWS
from cinetally.serving.versions import VersionedTable
from cinetally.session import configured
from cinetally.streaming.runner import await_queries
from tests.support import (
    LARGE_DATA_CONF,
    NOON,
    assert_rows,
    at,
    deliver,
    event,
    make_df,
    make_message,
    get_executed_plan,
    table,
)


def test_versions_are_superseded_only_after_grace_period(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), spark.range(1).schema)
    for num_rows in (1, 2, 3):
        versioned_table.replace(spark.range(num_rows))
    assert versioned_table.superseded() == []
    assert [
        Path(folder.uri).name for folder in versioned_table.superseded(timedelta(0))
    ] == ["version_2", "version_1"]


@pytest.mark.parametrize(
    "options", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"]
)
def test_partial_aggregates_merge_into_windows_without_regrouping_keys(
    spark, settings, monkeypatch, options
):
    store = ServingStore(spark, settings)
    window = (NOON, at(minutes=1))
    plans = []

    def spy_update(serving_table, rows, batch_id):
        plans.append(get_executed_plan(rows))
        ServingStore.update(store, serving_table, rows, batch_id)

    monkeypatch.setattr(store, "update", spy_update)
    with configured(spark, options):
        for batch_id, partial_counts in enumerate(
            ([(1, 1), (2, 2), (None, 4)], [(1, 8), (1, 8), (None, 32), (3, 64)], [])
        ):
            batch_df = table(
                spark,
                [(*window, *views) for views in partial_counts],
                MOVIE_VIEWS.schema.toDDL(),
            )
            store.add(MOVIE_VIEWS, batch_df, batch_id, lit(True))
    assert_rows(
        store.read(MOVIE_VIEWS.name).select("movie_id", "view_count"),
        [(1, 17), (2, 2), (3, 64), (None, 36)],
    )
    assert "LeftSemi" in plans[1] and "keys=[_touched" not in plans[1]


def test_interrupted_handover_keeps_cutoff_consistent_and_completes_on_retry(
    spark, settings, monkeypatch
):
    today = at(hours=-12)
    tomorrow = at(hours=12)
    layers = LayeredViews(spark, settings)
    history_df = make_df(spark, [event(), event(), event(time=tomorrow)])
    layers.hand_over(history_df, today)
    for offset, time in enumerate((NOON, tomorrow)):
        deliver(settings.topic.folder, [make_message(offset, event(time=time))])
        await_queries(layers.start())
    layers.live.compact()
    assert_rows(layers.read(), [("live", NOON, 1, 1), ("live", tomorrow, 1, 1)])

    expected_after_handover = [("batch", today, 1, 2), ("live", tomorrow, 1, 1)]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(layers.live, "remove_where", lambda condition: 1 / 0)
        layers.hand_over(history_df, tomorrow)
    assert_rows(layers.read(), expected_after_handover)
    for _ in range(2):
        layers.hand_over(history_df, tomorrow, grace=timedelta(0))
        assert layers.live.folder.names() == ["compacted_0_1_2"]

    deliver(settings.topic.folder, [make_message(2, event())])
    await_queries(layers.start())
    assert_rows(layers.live.read(), [(tomorrow, 1, 1)])
    assert_rows(layers.read(), [*expected_after_handover, ("deferred", today, 1, 1)])
