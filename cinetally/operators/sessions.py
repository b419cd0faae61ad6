"""Sessionize user events by inactivity gap.

Events in the same time slot, which is no wider than the session gap, always share a session, so they can be
pre-aggregated into *spans* before sorting. This leaves at most 48 spans per user per day, regardless of
event volume.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, when

from cinetally.functions.clock import MINUTE, micros_between, time_bucket_index
from cinetally.functions.events import is_view
from cinetally.operators.joins import join_lookup
from cinetally.operators.skew import HotKeys
from cinetally.workspace import materialize

# Inactivity longer than this ends a session.
SESSION_GAP = 30 * MINUTE


def sessionize(events: DataFrame, hot_users: HotKeys) -> DataFrame:
    """Aggregate timestamped events into one row per session, with its time span and event, view and movie counts."""
    return hot_users.split(
        events.select("user_id", "movie_id", "event_type", "event_ts"),
        ordinary=lambda df: _aggregate_sessions(
            with_session_number(events_to_spans(df))
        ),
        hot=lambda df: _aggregate_sessions(
            _with_session_number_by_slot(events_to_spans(df))
        ),
    )


def events_to_spans(events: DataFrame) -> DataFrame:
    """Convert each timestamped event to a single-event span, with the time `slot` used for pre-aggregation."""
    return events.withColumns(
        {
            "slot": time_bucket_index("event_ts", SESSION_GAP),
            "session_start": col("event_ts"),
            "session_end": col("event_ts"),
            "event_count": lit(1),
            "view_count": when(is_view(), 1).otherwise(0),
        }
    )


def span_aggregates(window: WindowSpec | None = None) -> list[Column]:
    """Return the aggregate expressions that merge the spans in a group, or over `window` if given."""
    agg_fns = {
        "session_start": F.min,
        "session_end": F.max,
        "event_count": F.sum,
        "view_count": F.sum,
    }
    return [
        (agg_fn(name).over(window) if window else agg_fn(name)).alias(name)
        for name, agg_fn in agg_fns.items()
    ]


def with_session_number(spans: DataFrame) -> DataFrame:
    """Add a per-user `session` number, shared by spans that overlap or are at most `SESSION_GAP` apart."""
    window = Window.partitionBy("user_id").orderBy("session_start")
    previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = micros_between(previous_end, "session_start") > SESSION_GAP
    return (
        spans.withColumn("_opens", is_new_session)
        .withColumn("session", count_if("_opens").over(window))
        .drop("_opens")
    )


def _with_session_number_by_slot(spans: DataFrame) -> DataFrame:
    """Number sessions like `with_session_number`, but sort only a user's slots so per-movie rows stay distributed."""
    movie_spans = materialize(
        spans.groupBy("user_id", "slot", "movie_id").agg(*span_aggregates()), "visits"
    )
    slot_sessions = with_session_number(
        movie_spans.groupBy("user_id", "slot").agg(*span_aggregates())
    )
    return join_lookup(
        movie_spans,
        slot_sessions.select("user_id", "slot", "session"),
        ["user_id", "slot"],
    )


def _aggregate_sessions(spans: DataFrame) -> DataFrame:
    movie_count = count_distinct("movie_id").alias("movie_count")
    return (
        spans.groupBy("user_id", "session")
        .agg(*span_aggregates(), movie_count)
        .drop("session")
    )
