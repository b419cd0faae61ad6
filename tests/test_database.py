"""Tests for JDBC serving tables, using the in-memory Derby bundled with Spark (runs in-process, opens no port)."""

import uuid
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, raise_error

from cinetally.plans.batch import serving_database_export
from cinetally.serving.database import SESSION_PREFIX, Database
from cinetally.serving.tables import EVENT_DISTRIBUTION, MOVIE_VIEWS, USER_STATS
from cinetally.session import with_default_conf
from cinetally.streaming.windows import start_window_tables
from tests.support import NOON, assert_rows, at, deliver, event, table, write_dataset


@pytest.fixture
def database():
    return Database(
        f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true", connections=2
    )


def make_user_stats_df(spark, *rows):
    return table(spark, rows, USER_STATS.schema.toDDL())


def table_names(spark, database):
    tables_df = spark.read.jdbc(database.url, "SYS.SYSTABLES").filter("TABLETYPE = 'T'")
    return {row.TABLENAME.lower() for row in tables_df.collect()}


def test_export_overwrites_stale_rows_in_configured_database(spark, database, tmp_path):
    database.replace(
        USER_STATS, make_user_stats_df(spark, (1, 50, 50, 1.0), (99, 1, 1, 1.0))
    )
    data_dir = write_dataset(
        tmp_path, [event(1, duration=30), event(1, None, duration=61), event(None)]
    )
    with with_default_conf(spark, {SESSION_PREFIX + "url": database.url}):
        assert_rows(
            serving_database_export(spark, data_dir),
            [(1, 2, 1, 45.5), (None, 1, 1, None)],
        )
    assert database.read(spark, USER_STATS).filter("user_id = 99").isEmpty()
    assert table_names(spark, database) == {USER_STATS.name}


def test_replace_preserves_constraints_and_rolls_back_on_violation(spark, database):
    database.replace(USER_STATS, make_user_stats_df(spark))
    database.execute(
        spark,
        f'ALTER TABLE {USER_STATS.name} ADD CONSTRAINT some_events CHECK ("total_events" > 0)',
    )
    database.replace(USER_STATS, make_user_stats_df(spark, (1, 1, 1, None)))
    with pytest.raises(Py4JJavaError, match="SOME_EVENTS"):
        database.replace(
            USER_STATS, make_user_stats_df(spark, (2, 2, 2, None), (3, 0, 0, None))
        )
    assert_rows(database.read(spark, USER_STATS), [(1, 1, 1, None)])
    assert table_names(spark, database) == {USER_STATS.name}


def test_failed_job_preserves_existing_rows(spark, database):
    database.replace(USER_STATS, make_user_stats_df(spark, (1, 1, 1, None)))
    failing_df = spark.range(1).select(
        col("id").cast("int"), "id", "id", raise_error("lost").cast("double")
    )
    with pytest.raises(Exception, match="lost"):
        database.replace(USER_STATS, failing_df.toDF(*USER_STATS.schema.names))
    assert_rows(database.read(spark, USER_STATS), [(1, 1, 1, None)])


def test_replace_deduplicates_rows_from_task_retries(spark, database):
    database.replace(
        USER_STATS, make_user_stats_df(spark, *[(1, 1, 1, None), (None, 2, 2, 0.5)] * 2)
    )
    assert_rows(database.read(spark, USER_STATS), [(1, 1, 1, None), (None, 2, 2, 0.5)])


def test_update_upserts_window_rows_idempotently(spark, database):
    window_1 = (NOON, at(minutes=1))
    window_2 = (at(minutes=1), at(minutes=2))
    unchanged = [(*window_2, 5, 1), (*window_2, None, 1), (*window_1, 6, 1)]
    updated = [(*window_1, 5, 3), (*window_1, None, 2)]
    for batch in (
        [(*window_1, 5, 1), (*window_1, None, 1), *unchanged],
        updated,
        updated,
    ):
        database.update(MOVIE_VIEWS, table(spark, batch, MOVIE_VIEWS.schema.toDDL()))
    assert_rows(database.read(spark, MOVIE_VIEWS), unchanged + updated)


def test_update_upserts_on_string_keys_without_truncation(spark, database):
    def upsert_counts(*counts):
        rows = [(NOON, at(minutes=1), *count) for count in counts]
        database.update(
            EVENT_DISTRIBUTION, table(spark, rows, EVENT_DISTRIBUTION.schema.toDDL())
        )

    long_key = "再" * 40_000
    upsert_counts(
        ("view", 1),
        ("view ", 1),
        ("VIEW", 1),
        ("", 1),
        (None, 1),
        (long_key, 1),
        (long_key + "!", 1),
    )
    upsert_counts(*[("view", 2), (None, 3), (long_key, 4)] * 2)
    stored_df = database.read(spark, EVENT_DISTRIBUTION).select(
        "event_type", "event_count"
    )
    assert_rows(
        stored_df,
        [
            ("view", 2),
            ("view ", 1),
            ("VIEW", 1),
            ("", 1),
            (None, 3),
            (long_key, 4),
            (long_key + "!", 1),
        ],
    )


def test_update_only_appends_when_database_deduplicates_by_key(spark, database):
    versions = [(NOON, at(minutes=1), 5, views) for views in (1, 3)]
    for version in versions:
        replace(database, replaces_by_key=True).update(
            MOVIE_VIEWS, table(spark, [version], MOVIE_VIEWS.schema.toDDL())
        )
    assert_rows(database.read(spark, MOVIE_VIEWS), versions)
