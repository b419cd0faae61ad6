"""Tests for timestamp and JSON parsing. The malformed inputs are synthetic."""

import json
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from cinetally.cli import instant
from cinetally.functions.clock import (
    MINUTE,
    parse_time,
    time_bucket_start,
    utc_date,
    utc_hour,
    utc_weekday,
)
from cinetally.functions.codec import decode_lines, decode_messages, encode_messages
from cinetally.functions.selections import COMPLETES, RATED, VIEWS
from cinetally.schema import EVENT_COLUMNS, JSON_SCHEMA, LINE_SCHEMA, MESSAGE_SCHEMA
from tests.support import (
    assert_rows,
    event,
    make_file_lines,
    make_df,
    make_message,
    collect_rows,
    table,
)

NULL_ROW = (None,) * 7


@pytest.mark.parametrize("zone", ["spark", "in_utc"])
def test_parse_time_returns_utc_timestamp_or_null(spark, request, zone):
    request.getfixturevalue(zone)
    expected = {
        "2025-03-09": datetime(2025, 3, 9, tzinfo=UTC),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
        "2025-03-09 02:30:00.25": datetime(2025, 3, 9, 2, 30, 0, 250000, tzinfo=UTC),
        "2025-03-09T02:30:00.000001Z": datetime(2025, 3, 9, 2, 30, 0, 1, tzinfo=UTC),
        "2025-03-09T02:30:00+05:30": datetime(2025, 3, 8, 21, tzinfo=UTC),
        "1969-12-31T18:59:59-05:00": datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
    }
    invalid = [
        None,
        "",
        "now",
        "epoch",
        "2025",
        "2025-03",
        "12:30:00",
        "09/03/2025",
        "09-03-2025",
        "1741487400000",
    ]
    invalid += [
        "2025-02-30",
        "2025-03-09T25:61:00",
        "2025-03-09T24:00:00",
        "2025-03-09T02:30:00+25:00",
    ]
    expected |= dict.fromkeys(invalid)
    df = table(spark, [[text] for text in expected], "text string")
    assert_rows(df.select("text", parse_time(col("text"))), expected.items())


@pytest.mark.parametrize("zone", ["spark", "in_utc"])
def test_parse_time_matches_python_on_random_inputs(spark, request, zone):
    request.getfixturevalue(zone)
    rng = random.Random(1)
    expected = {}
    for _ in range(3000):
        date_str = f"{rng.choice([1582, 1900, 1969, 2024, 2025, 9000])}-{rng.randint(0, 13):02}-{rng.randint(0, 32):02}"
        time_str = f"{rng.choice([0, 2, 23, 25]):02}:{rng.randint(0, 61):02}:{rng.randint(0, 61):02}"
        suffix = rng.choice(["", ".5", ".025", ".999999"]) + rng.choice(
            ["", "", "Z", "+05:30", "-11:00", "+00:00"]
        )
        text = date_str + rng.choice(
            ["", f"T{time_str}{suffix}", f" {time_str}{suffix}"]
        )
        try:
            expected[text] = instant(text).astimezone(UTC)
        except ValueError:
            expected[text] = None
    df = table(spark, [[text] for text in expected], "text string")
    assert_rows(df.select("text", parse_time(col("text"))), expected.items())


def test_time_buckets_align_to_utc_before_and_after_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC),
        datetime(2025, 3, 9, 0, 5, tzinfo=UTC),
    ]
    result_df = table(spark, [[ts] for ts in timestamps], "t timestamp").select(
        time_bucket_start("t", 5 * MINUTE),
        utc_date("t"),
        utc_hour("t"),
        utc_weekday("t"),
    )
    assert_rows(
        result_df,
        [
            (datetime(1969, 12, 31, 23, 55, tzinfo=UTC), date(1969, 12, 31), 23, 3),
            (timestamps[1], date(2025, 3, 9), 0, 7),
        ],
    )


def test_invalid_field_decodes_to_null_and_malformed_payload_to_null_row(spark):
    expected = {
        '{"user_id": "7", "movie_id": 2}': (None, None, 2, None, None, None, None),
        '{"duration": 12.5, "rating": 3}': (None, None, None, None, None, None, 3),
        '{"event_id": "d", "user_id": 99999999999, "rating": true}': (
            "d",
            *NULL_ROW[1:],
        ),
        '{"event_id": 5, "timestamp": -17}': ("5", None, None, None, "-17", None, None),
        '{"user_id": 1, "Rating": 4, "x": {"rating": 1}}': (
            None,
            1,
            None,
            None,
            None,
            None,
            None,
        ),
        ' {"event_type": " Vïew "}\r\n': (None, None, None, " Vïew ", None, None, None),
    } | dict.fromkeys([None, "", "null", "17", "not json", b"\x1f\x8b\xff"], NULL_ROW)
    messages_df = make_df(
        spark,
        [make_message(offset, value) for offset, value in enumerate(expected)],
        MESSAGE_SCHEMA,
    )
    decoded_df = decode_messages(messages_df).select("msg_offset", *EVENT_COLUMNS)
    assert_rows(
        decoded_df,
        [(offset, *fields) for offset, fields in enumerate(expected.values())],
    )


def test_truncated_lines_decode_to_null_rows_and_blank_lines_are_skipped(spark):
    line = '{"event_id": "a", "user_id": 1, "movie_id": [3], "player": {"x": 1}, "timestamp": {"a": 1}, "rating": 4}'
    truncated_lines = [line[:length] for length in range(1, len(line))]
    lines_df = make_df(
        spark, make_file_lines("cut.json", [*truncated_lines, "", " \t "]), LINE_SCHEMA
    )
    assert_rows(
        decode_lines(lines_df).select(*EVENT_COLUMNS), [NULL_ROW] * len(truncated_lines)
    )


def test_messages_are_keyed_by_user_and_round_trip(spark):
    events = [
        event(-3, 2, 'a"\\\n再', "", 0, 5, "x" * 5000),
        dict.fromkeys(EVENT_COLUMNS),
        dict.fromkeys(EVENT_COLUMNS),
    ]
    messages_df = encode_messages(make_df(spark, events))
    assert_rows(messages_df.select("msg_key"), [[b"-3"], [None], [None]])
    assert all(
        list(json.loads(row.msg_value)) == JSON_SCHEMA.names
        for row in messages_df.collect()
    )
    assert_rows(
        decode_messages(messages_df).select(*EVENT_COLUMNS),
        [tuple(record.values()) for record in events],
    )


@pytest.mark.parametrize(
    "wanted", [[VIEWS], [RATED], [VIEWS, COMPLETES]], ids=["views", "rated", "either"]
)
def test_prefiltering_raw_json_matches_filtering_after_parsing(spark, wanted):
    payloads = [
        event(),
        event(kind="complete", rating=-1),
        event(kind="pause", event_id="view"),
        r'{"event_type": "\u0076iew", "r\u0061ting": 2}',
        '{"player": {"rating": null, "event_type": "view"}, "rating"\n:\t0}',
        '{"player": {"rating": 3}, "rating": null}',
        "{'event_type': 'view', 'rating': 1}",
        '{"event_type": "view", "rating": 4',
        None,
    ]
    messages_df = make_df(
        spark,
        [make_message(offset, value) for offset, value in enumerate(payloads)],
        MESSAGE_SCHEMA,
    )
    expected_df = decode_messages(messages_df).filter(
        " OR ".join(selection.condition for selection in wanted)
    )
    assert_rows(decode_messages(messages_df, *wanted), collect_rows(expected_df))
