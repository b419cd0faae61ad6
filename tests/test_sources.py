"""Tests for the landing folder and topic sources. Malformed lines are synthetic."""

import json
import logging
from pathlib import Path

import pytest

from cinetally.functions.codec import decode_messages
from cinetally.plans.ingest import publish_events, publish_events_job
from cinetally.schema import EVENT_COLUMNS, JSON_NAMES, MESSAGE_SCHEMA
from cinetally.sources.dataset import read_history
from cinetally.sources.topic import from_kafka_records, to_kafka_records
from tests.support import NOON, assert_rows, event, make_df, collect_rows, table


def test_published_messages_encode_all_events_losslessly(spark, odd_data):
    published_df = publish_events_job(spark, odd_data)
    assert_rows(
        published_df.select(*EVENT_COLUMNS), collect_rows(read_history(spark, odd_data))
    )
    for row in published_df.collect():
        assert row.msg_key == (None if row.user_id is None else str(row.user_id))
        assert json.loads(row.msg_value) == {
            name: row[column] for column, name in JSON_NAMES.items()
        }


def test_publishing_twice_assigns_unique_offsets_per_partition(spark, settings):
    for _ in range(2):
        publish_events(make_df(spark, [event(user) for user in range(20)]), settings)
    assert (
        settings.topic.read(spark)
        .select("msg_partition", "msg_offset")
        .distinct()
        .count()
        == 40
    )


def test_kafka_records_round_trip_through_messages(spark):
    position_ddl = "topic string, partition int, offset bigint"
    kafka_schema = f"key binary, value binary, {position_ddl}, timestamp timestamp, timestampType int"
    messages_df = from_kafka_records(
        table(spark, [(b"1", b"{}", "views", 2, 30, NOON, 1)], kafka_schema)
    )
    assert messages_df.schema == MESSAGE_SCHEMA
    assert collect_rows(messages_df) == [(30, 2, NOON, b"1", b"{}")]
    assert to_kafka_records(messages_df).first().asDict() == {
        "key": b"1",
        "value": b"{}",
    }


def test_publishing_partitions_by_user_and_preserves_order(spark, settings):
    for start in (0, 60):
        publish_events(
            make_df(
                spark, [event(i % 6, duration=i) for i in range(start, start + 60)]
            ),
            settings,
        )
    published = (
        decode_messages(settings.topic.read(spark)).orderBy("msg_offset").collect()
    )
    assert len({(row.user_id, row.msg_partition) for row in published}) == 6
    assert len({row.msg_partition for row in published}) > 1
    assert [row.duration for row in published if row.user_id == 2] == list(
        range(2, 120, 6)
    )
