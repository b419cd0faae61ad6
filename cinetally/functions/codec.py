"""JSON serialization and deserialization of events, always using the declared schema."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    from_json,
    json_object_keys,
    lit,
    struct,
    to_json,
    when,
)

from cinetally.functions.events import evaluate_once
from cinetally.functions.selections import EventFilter, may_contain
from cinetally.schema import JSON_NAMES, JSON_SCHEMA


def json_fields() -> list[Column]:
    """Return the event columns aliased to their JSON field names."""
    return [col(column).alias(json_name) for column, json_name in JSON_NAMES.items()]


def event_fields(prefix: str = "") -> list[Column]:
    """Return parsed JSON fields aliased to their column names. `prefix` is the path to their parent struct."""
    return [
        col(prefix + json_name).alias(column)
        for column, json_name in JSON_NAMES.items()
    ]


def is_blank(text: Column) -> Column:
    return btrim(text, lit(" \t")) == ""


def is_json_object(text: Column) -> Column:
    return json_object_keys(_null_if_truncated(text)).isNotNull()


def decode_json(df: DataFrame, text: Column, *filters: EventFilter) -> DataFrame:
    """Add the seven event columns from the JSON in `text`, parsing it at most once per row.

    Malformed rows never raise. A missing or mistyped field nulls only that column; input that is not a JSON
    object nulls all seven. If `filters` are given, only events matching at least one of them are returned.
    """
    if filters:
        candidates = df.filter(
            reduce(
                or_,
                [may_contain(text, event_filter.pattern) for event_filter in filters],
            )
        )
        return decode_json(candidates, text).filter(
            " OR ".join(event_filter.condition for event_filter in filters)
        )
    parsed = df.withColumn("_event", from_json(_null_if_truncated(text), JSON_SCHEMA))
    return parsed.withColumn("_event", evaluate_once(col("_event"))).select(
        *df.columns, *event_fields("_event.")
    )


def decode_messages(messages: DataFrame, *filters: EventFilter) -> DataFrame:
    """Add event columns parsed from `msg_value` to a batch or streaming DataFrame of topic messages."""
    return decode_json(messages, col("msg_value").cast("string"), *filters)


def decode_lines(lines: DataFrame, *filters: EventFilter) -> DataFrame:
    """Add event columns parsed from the lines of landed files, dropping blank lines."""
    text = col("line_text")
    return decode_json(lines.filter(~is_blank(text)), text, *filters)


def encode_messages(events: DataFrame) -> DataFrame:
    """Serialize each event to a binary `msg_key` and `msg_value`. Keying by user preserves per-user ordering."""
    value = to_json(struct(*json_fields()), {"ignoreNullFields": "false"})
    return events.select(
        col("user_id").cast("string").cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
    )


def _null_if_truncated(text: Column) -> Column:
    """Return null if the closing brace is missing, since Spark might otherwise parse a partial record."""
    return when(text.endswith("}") | text.rlike(r"\}\s+\z"), text)
