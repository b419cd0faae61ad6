"""Test data builders and assertion helpers. All input data is synthetic."""

import json
import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cinetally.operators.joins import BROADCAST_BYTES_SETTING
from cinetally.operators.skew import ROWS_PER_SALT_SETTING
from cinetally.schema import EVENT_SCHEMA, JSON_NAMES, LINE_SCHEMA, MESSAGE_SCHEMA

NOON = datetime(2025, 3, 10, 12, tzinfo=UTC)
TABLES = {
    "viewing_events": EVENT_SCHEMA,
    "event_lines": LINE_SCHEMA,
    "topic_messages": MESSAGE_SCHEMA,
}

UTC_CONF = {"spark.sql.session.timeZone": "UTC"}
LARGE_DATA_CONF = {
    BROADCAST_BYTES_SETTING: "-1",
    ROWS_PER_SALT_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def at(**offset: float) -> datetime:
    """Return a timestamp offset from `NOON` (a Monday), e.g. `at(minutes=5)`."""
    return NOON + timedelta(**offset)


def event(
    user=1, movie=1, kind="view", time=NOON, duration=None, rating=None, event_id="e"
) -> dict:
    timestamp_str = time.isoformat() if isinstance(time, datetime) else time
    return dict(
        zip(
            EVENT_SCHEMA.names,
            (event_id, user, movie, kind, timestamp_str, duration, rating),
        )
    )


def as_json(payload: dict | str) -> str:
    if isinstance(payload, str):
        return payload
    return json.dumps(
        {JSON_NAMES.get(name, name): value for name, value in payload.items()},
        ensure_ascii=False,
    )


def make_message(
    offset: int,
    payload: dict | str | bytes | None,
    arrival_time: datetime = NOON,
    partition: int = 0,
) -> dict:
    value = as_json(payload).encode() if isinstance(payload, dict | str) else payload
    return dict(
        zip(MESSAGE_SCHEMA.names, (offset, partition, arrival_time, None, value))
    )


def make_file_lines(
    file_name: str, payloads: Iterable[dict | str], arrival_time: datetime = NOON
) -> list[dict]:
    lines = [
        (file_name, line_no, arrival_time, as_json(payload))
        for line_no, payload in enumerate(payloads, 1)
    ]
    return [dict(zip(LINE_SCHEMA.names, line)) for line in lines]


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = EVENT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def table(spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return make_df(spark, [dict(zip(schema.names, row)) for row in rows], schema)


def write_dataset(data_dir: Path, events=(), lines=(), messages=()) -> str:
    data_dir.mkdir(exist_ok=True)
    for (name, schema), rows in zip(TABLES.items(), (events, lines, messages)):
        pq.write_table(make_arrow_table(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def deliver(topic_dir: str, messages: Iterable[dict]) -> None:
    """Append messages to a folder-backed topic as a single Parquet file."""
    topic_path = Path(topic_dir)
    topic_path.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    temp_path = topic_path / "_incoming"
    pq.write_table(make_arrow_table(messages, MESSAGE_SCHEMA), temp_path)
    temp_path.rename(topic_path / f"{len(list(topic_path.iterdir())):04}.parquet")


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to UTC."""
    rows = df.collect()
    return [
        tuple(
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in row
        )
        for row in rows
    ]


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a dataset and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(query)
        rows = result.fetchall()
        return result.columns, [
            tuple(
                value.replace(tzinfo=UTC) if isinstance(value, datetime) else value
                for value in row
            )
            for row in rows
        ]


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match, including duplicates, ignoring order and floating-point rounding errors."""

    def sort_key(row: Sequence) -> str:
        return repr(
            [
                round(value, 6) + 0.0 if isinstance(value, float) else value
                for value in row
            ]
        )

    actual_rows = sorted(collect_rows(df), key=sort_key)
    expected_rows = sorted(map(tuple, expected), key=sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    columns, expected = run_sql(query, data_dir)
    assert df.columns == columns
    assert_rows(df, expected)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _is_close(value: object, other: object) -> bool:
    if isinstance(value, float) and other is not None:
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-12)
    return value == other
