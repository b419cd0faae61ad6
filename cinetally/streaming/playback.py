"""Streaming tables of per-user playback activity: sessions, continue watching and view completions.

Events may arrive arbitrarily late, so these jobs use no watermark. Results are independent
of event order and micro-batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    least,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from cinetally.config import Settings
from cinetally.functions.clock import SECOND, floor_div, micros_between
from cinetally.functions.events import (
    COMPLETION_TIMEOUT,
    has,
    is_type,
    filter_valid_timestamps,
    event_type_name,
    event_type_index,
)
from cinetally.functions.selections import COMPLETES, VIEWS
from cinetally.operators.sequences import adaptive_time_bucket, with_next_match
from cinetally.operators.sessions import (
    SESSION_GAP,
    events_to_spans,
    span_aggregates,
    with_session_number,
)
from cinetally.registry import dataset_job
from cinetally.schema import PLAYBACK_TYPES, struct_of
from cinetally.streaming.reach import Reach
from cinetally.streaming.runner import (
    KeyedTable,
    StreamJob,
    replay_settings,
    await_queries,
)

_USER_MOVIE_FIELDS = {"user_id": IntegerType(), "movie_id": IntegerType()}

# Tables used as job state are keyed by timestamp first, so a micro-batch can skip unaffected time ranges.
LIVE_SESSIONS = KeyedTable(
    "live_sessions",
    struct_of(
        user_id=IntegerType(),
        session_start=TimestampType(),
        session_end=TimestampType(),
        event_count=LongType(),
        view_count=LongType(),
    ),
    ("session_start", "user_id"),
)
CONTINUE_WATCHING = KeyedTable(
    "continue_watching",
    struct_of(
        **_USER_MOVIE_FIELDS, playback_state=StringType(), last_time=TimestampType()
    ),
    (*_USER_MOVIE_FIELDS,),
)
VIEW_COMPLETIONS = KeyedTable(
    "view_completions",
    struct_of(
        **_USER_MOVIE_FIELDS,
        view_time=TimestampType(),
        complete_time=TimestampType(),
        elapsed_seconds=DoubleType(),
    ),
    ("view_time", *_USER_MOVIE_FIELDS),
)
SEEN_COMPLETES = KeyedTable(
    "seen_completes",
    struct_of(**_USER_MOVIE_FIELDS, event_ts=TimestampType()),
    ("event_ts", *_USER_MOVIE_FIELDS),
)


def start_sessions(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Incrementally sessionize each user's events.

    Spark's `session_window` cannot update a table or retract a session that a late event has merged
    into another, so the sessions table itself is used as the state.
    """
    job = StreamJob(spark, settings, LIVE_SESSIONS.name)
    session_log = LIVE_SESSIONS.log(spark, settings)

    def update_sessions(events: DataFrame, batch_id: int) -> None:
        time_filter = Reach.of(events, "event_ts", SESSION_GAP).touches(
            "session_start", "session_end"
        )
        stored_sessions = session_log.read_touched(
            events.select("user_id"), before=batch_id, within=time_filter
        )
        session_log.write(session_changes(stored_sessions, events), batch_id)

    events = filter_valid_timestamps(job.events().filter(has("user_id"))).select(
        "user_id", "event_type", "event_ts"
    )
    return job.on_each_batch(events, update_sessions)


def session_changes(stored_sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Return new and updated sessions, plus `deleted` tombstones for stored sessions merged into them."""
    new_spans = (
        events_to_spans(events)
        .groupBy("user_id", "slot")
        .agg(*span_aggregates())
        .drop("slot")
    )
    spans = new_spans.withColumn("is_fresh", lit(True)).unionByName(
        stored_sessions.withColumn("is_fresh", lit(False))
    )
    window_spec = Window.partitionBy("user_id", "session")
    return (
        with_session_number(spans)
        # Merge new and stored spans with the same start time, since it must be unique per user.
        .groupBy("user_id", "session", col("session_start").alias("own_start"))
        .agg(*span_aggregates(), bool_or("is_fresh").alias("is_fresh"))
        .select(
            "user_id",
            "own_start",
            *span_aggregates(window_spec),
            bool_or("is_fresh").over(window_spec).alias("changed"),
        )
        .filter("changed")
        .withColumns(
            {
                "deleted": col("own_start") != col("session_start"),
                "session_start": col("own_start"),
            }
        )
    )


def start_continue_watching(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Maintain the list of movies that each user has started but not completed.

    The state is one integer per user and movie, encoded to order events by timestamp and then by type. It is
    retained after a completion, so that an older, out-of-order event cannot re-add the movie.
    """
    job = StreamJob(spark, settings, CONTINUE_WATCHING.name)
    type_count = len(PLAYBACK_TYPES)
    latest_events = (
        filter_valid_timestamps(
            job.events().filter(
                has(*_USER_MOVIE_FIELDS) & col("event_type").isin(*PLAYBACK_TYPES)
            )
        )
        .groupBy(*_USER_MOVIE_FIELDS)
        .agg(
            F.max(unix_micros("event_ts") * type_count + event_type_index()).alias(
                "latest"
            )
        )
    )
    latest_type = event_type_name(pmod("latest", lit(type_count)).cast("int"))
    playback_states = latest_events.select(
        *_USER_MOVIE_FIELDS,
        when(latest_type == "pause", "paused")
        .otherwise("playing")
        .alias("playback_state"),
        timestamp_micros(floor_div(col("latest"), type_count)).alias("last_time"),
        (latest_type == "complete").alias("deleted"),
    )
    return job.upsert_into(playback_states, CONTINUE_WATCHING)


def start_view_completions(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Incrementally match each view to its first subsequent completion within the timeout, if any.

    A stream-stream join would match each view to every completion in range. Instead, each micro-batch is
    as-of joined with the stored views and completions for the same users and movies.
    """
    job = StreamJob(spark, settings, VIEW_COMPLETIONS.name)
    match_log = VIEW_COMPLETIONS.log(spark, settings)
    completion_log = SEEN_COMPLETES.log(spark, settings)

    def update_matches(events: DataFrame, batch_id: int) -> None:
        time_ranges = Reach.of(events, "event_ts", COMPLETION_TIMEOUT)
        affected_keys = events.select(*_USER_MOVIE_FIELDS)
        stored_matches = match_log.read_touched(
            affected_keys, batch_id, within=time_ranges.touches("view_time")
        )
        stored_completions = completion_log.read_touched(
            affected_keys, batch_id, within=time_ranges.touches("event_ts")
        )
        match_log.write(
            match_changes(stored_matches, stored_completions, events), batch_id
        )
        completion_log.write(events.filter("is_complete").distinct(), batch_id)

    events = filter_valid_timestamps(
        job.events(VIEWS, COMPLETES).filter(has(*_USER_MOVIE_FIELDS))
    ).withColumn("is_complete", is_type("complete"))
    return job.on_each_batch(
        events.select(*_USER_MOVIE_FIELDS, "event_ts", "is_complete"), update_matches
    )


def match_changes(
    stored_matches: DataFrame, stored_completions: DataFrame, events: DataFrame
) -> DataFrame:
    """Return matches for new views, and for stored views that now have a first or earlier completion."""
    stored_views = stored_matches.select(
        *_USER_MOVIE_FIELDS,
        col("view_time").alias("event_ts"),
        lit(False).alias("is_complete"),
        lit(True).alias("is_stored"),
        col("complete_time").alias("stored_match"),
    )
    merged_events = (
        events.unionByName(stored_completions.withColumn("is_complete", lit(True)))
        .unionByName(stored_views, allowMissingColumns=True)
        .groupBy(*_USER_MOVIE_FIELDS, "event_ts", "is_complete")
        .agg(
            F.max("is_stored").alias("is_stored"),
            F.max("stored_match").alias("stored_match"),
        )
    )
    time_bucket = adaptive_time_bucket(
        events, list(_USER_MOVIE_FIELDS), unix_micros("event_ts")
    )
    within_timeout = micros_between("event_ts", "next_match") <= COMPLETION_TIMEOUT
    earliest_completion = least(when(within_timeout, col("next_match")), "stored_match")
    return (
        with_next_match(
            merged_events,
            list(_USER_MOVIE_FIELDS),
            "event_ts",
            "is_complete",
            time_bucket,
        )
        .filter(~col("is_complete"))
        .withColumns(
            {"view_time": col("event_ts"), "complete_time": earliest_completion}
        )
        .filter(
            col("is_stored").isNull()
            | ~col("complete_time").eqNullSafe(col("stored_match"))
        )
        .withColumn(
            "elapsed_seconds", micros_between("view_time", "complete_time") / SECOND
        )
    )


@dataset_job
def stream_viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return viewing sessions built from the stream. A late event may merge two sessions."""
    settings = replay_settings(spark, data_dir)
    await_queries(start_sessions(spark, settings))
    return LIVE_SESSIONS.read(spark, settings)


@dataset_job
def stream_continue_watching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's playing and paused movies, derived from the stream."""
    settings = replay_settings(spark, data_dir)
    await_queries(start_continue_watching(spark, settings))
    return CONTINUE_WATCHING.read(spark, settings)


@dataset_job
def stream_view_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every view in the stream with its first completion within four hours, if any."""
    settings = replay_settings(spark, data_dir)
    await_queries(start_view_completions(spark, settings))
    return VIEW_COMPLETIONS.read(spark, settings)
