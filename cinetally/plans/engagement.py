"""User engagement metrics: sessions, funnels, event transitions, daily activity and retention."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    timestamp_micros,
    try_element_at,
    unix_micros,
    when,
    zeroifnull,
)

from cinetally.functions.clock import SECOND, micros_between, time_bucket_index
from cinetally.functions.events import (
    has,
    is_type,
    is_view,
    filter_valid_timestamps,
    event_type_name,
    event_type_index,
)
from cinetally.operators.joins import join_lookup
from cinetally.operators.sequences import deduplicate_with_leads, peak_overlap
from cinetally.operators.sessions import sessionize
from cinetally.operators.skew import HotKeys
from cinetally.periods import REPORT_PERIOD, Period
from cinetally.registry import dataset_job
from cinetally.schema import EVENT_COLUMNS, EVENT_TYPES, PLAYBACK_TYPES
from cinetally.sources.dataset import read_history
from cinetally.workspace import materialize

# Burst threshold: an event rate higher than a person with a remote control would produce.
BURST_MIN_EVENTS = 20
BURST_WINDOW = 60 * SECOND

_USER_MOVIE_KEYS = ["user_id", "movie_id"]


def sessions(events: DataFrame) -> DataFrame:
    """Return each user's sessions with their event, view and distinct movie counts."""
    user_events = events.filter(has("user_id"))
    return sessionize(
        filter_valid_timestamps(user_events), HotKeys.of(user_events, ["user_id"])
    )


def first_viewings(events: DataFrame) -> DataFrame:
    """Return the first `view_time`, first `complete_time` at or after it, and `last_rated` per user and movie."""
    funnel_events = filter_valid_timestamps(
        events.filter(
            has(*_USER_MOVIE_KEYS) & (is_view() | is_type("complete") | has("rating"))
        )
    )
    event_ts = col("event_ts")
    first_views = materialize(
        funnel_events.groupBy(*_USER_MOVIE_KEYS)
        .agg(
            F.min(when(is_view(), event_ts)).alias("view_time"),
            F.min(when(is_type("complete"), event_ts)).alias("first_complete"),
            F.max(when(is_type("complete"), event_ts)).alias("last_complete"),
            F.max(when(has("rating"), event_ts)).alias("last_rated"),
        )
        .filter(has("view_time")),
        "first-views",
    )
    # Only the few user-movie pairs with completions on both sides of the first view need a second pass over the events.
    unresolved = first_views.filter(
        "first_complete < view_time AND view_time <= last_complete"
    ).select(*_USER_MOVIE_KEYS, "view_time")
    completions = events.filter(is_type("complete") & has(*_USER_MOVIE_KEYS)).select(
        *_USER_MOVIE_KEYS, "event_time"
    )
    resolved = (
        filter_valid_timestamps(join_lookup(completions, unresolved, _USER_MOVIE_KEYS))
        .filter(event_ts >= col("view_time"))
        .groupBy(*_USER_MOVIE_KEYS)
        .agg(F.min(event_ts).alias("later_complete"))
    )
    complete_time = when(
        col("first_complete") >= col("view_time"), col("first_complete")
    )
    return first_views.join(resolved, _USER_MOVIE_KEYS, "left").select(
        *_USER_MOVIE_KEYS,
        "view_time",
        complete_time.otherwise(col("later_complete")).alias("complete_time"),
        "last_rated"
    )


def completion_funnel(events: DataFrame) -> DataFrame:
    """Count users per movie at each successive funnel stage: viewed, completed, then rated."""
    return (
        first_viewings(events)
        .groupBy("movie_id")
        .agg(
            count("*").alias("viewers"),
            count("complete_time").alias("finishers"),
            count_if(col("last_rated") >= col("complete_time")).alias("raters"),
        )
        .withColumn("completion_rate", col("finishers") / col("viewers"))
    )


def pause_resume_stats(events: DataFrame) -> DataFrame:
    """Return pause counts and durations per movie. A pause is resumed if the next playback event is a resume."""
    pauses = _with_next_event(events, PLAYBACK_TYPES).filter(
        col("step") == EVENT_TYPES.index("pause")
    )
    is_resumed = col("next_1.step") == EVENT_TYPES.index("resume")
    pause_micros = when(is_resumed, micros_between("event_ts", "next_1.event_ts"))
    return pauses.groupBy("movie_id").agg(
        count("*").alias("pauses"),
        count(pause_micros).alias("resumed"),
        (avg(pause_micros) / SECOND).alias("avg_break_seconds"),
        (F.max(pause_micros) / SECOND).alias("max_break_seconds"),
    )


def transition_probabilities(events: DataFrame) -> DataFrame:
    """Return counts and probabilities of event type transitions within user-movie sequences, including to `end`."""
    return (
        _with_next_event(events, EVENT_TYPES)
        .groupBy("step", col("next_1.step").alias("next_step"))
        .count()
        .select(
            event_type_name(col("step")).alias("from_type"),
            coalesce(event_type_name(col("next_step")), lit("end")).alias("to_type"),
            col("count").alias("step_count"),
            (col("count") / F.sum("count").over(Window.partitionBy("step"))).alias(
                "probability"
            ),
        )
    )


def _with_next_event(events: DataFrame, event_types: Sequence[str]) -> DataFrame:
    """Deduplicate events per user and movie and attach the next event, breaking timestamp ties by event type."""
    valid_events = events.filter(
        has(*_USER_MOVIE_KEYS) & col("event_type").isin(*event_types)
    )
    steps = filter_valid_timestamps(valid_events).select(
        *_USER_MOVIE_KEYS, "event_ts", event_type_index().alias("step")
    )
    return deduplicate_with_leads(
        steps, HotKeys.of(valid_events, _USER_MOVIE_KEYS), tie_breaker="step"
    )


def detect_bursts(events: DataFrame, min_events: int = BURST_MIN_EVENTS) -> DataFrame:
    """Return users with at least `min_events` distinct events in a sliding window starting at any of their events.

    A window starting at s contains the event at t if s is in (t - BURST_WINDOW, t]. Negating timestamps makes these
    standard [start, end) intervals, so the earliest peak window starts at the last instant of their peak overlap.
    """
    user_events = events.filter(has("user_id")).select(*EVENT_COLUMNS)
    candidate_events = join_lookup(
        user_events,
        _find_burst_candidates(user_events, min_events),
        ["user_id"],
        "left_semi",
    )
    candidate_events = materialize(candidate_events, "suspected-events")
    negated_ts = -unix_micros("event_ts")
    hot_users = HotKeys.of(candidate_events, ["user_id"])
    peaks = peak_overlap(
        filter_valid_timestamps(candidate_events),
        hot_users,
        negated_ts,
        negated_ts + BURST_WINDOW,
        latest=True,
    )
    return peaks.filter(col("peak") >= min_events).select(
        "user_id",
        col("peak").alias("peak_events"),
        timestamp_micros(-col("peak_at")).alias("peak_start"),
        col("intervals").alias("total_events"),
    )


def _find_burst_candidates(events: DataFrame, min_events: int) -> DataFrame:
    """Find users who may have a burst. A burst spans at most two time buckets, so one has at least half its events."""
    bucket_counts = (
        filter_valid_timestamps(events)
        .groupBy("user_id", time_bucket_index("event_ts", BURST_WINDOW))
        .count()
    )
    return materialize(
        bucket_counts.filter(col("count") * 2 >= min_events)
        .select("user_id")
        .distinct(),
        "burst-suspects",
    )


def active_users(events: DataFrame, period: Period) -> DataFrame:
    """Return exact daily active, weekly active and new user counts for every day of the period."""
    user_window = Window.partitionBy("user_id").orderBy("day")
    # Each active day adds its user to the weekly count for up to seven days, stopping before their next active day.
    interval_end = least(
        col("day") + 6, lead("day").over(user_window) - 1, lit(period.days - 1)
    )
    is_new = lag("day").over(user_window).isNull()
    interval_days = (
        _active_days(events, period)
        .select(
            col("day").alias("since"),
            interval_end.alias("until"),
            is_new.alias("is_new"),
        )
        .groupBy("since", "until", "is_new")
        .count()
        .withColumn("day", explode(sequence("since", "until")))
    )
    is_active_day = col("day") == col("since")
    metric_conditions = {
        "active_users": is_active_day,
        "weekly_users": has("count"),
        "new_users": is_active_day & col("is_new"),
    }
    return (
        interval_days.unionByName(
            events.sparkSession.range(period.days, numPartitions=1).toDF("day"),
            allowMissingColumns=True,
        )
        .groupBy(period.date_of_day("day").alias("event_date"))
        .agg(
            *[
                F.sum(when(condition, col("count")).otherwise(0)).alias(name)
                for name, condition in metric_conditions.items()
            ]
        )
    )


def retention(events: DataFrame, period: Period) -> DataFrame:
    """Compute daily retention for user cohorts, defined by the day of their first view in the period."""
    cohort_counts = (
        _active_days(events.filter(is_view()), period)
        .withColumn("cohort", F.min("day").over(Window.partitionBy("user_id")))
        .groupBy("cohort", (col("day") - col("cohort")).alias("days_since"))
        .count()
    )
    # A cohort's counts fit in one small map, which is used to zero-fill days with no returning users.
    counts_by_day = map_from_entries(collect_list(struct("days_since", "count")))
    return (
        cohort_counts.groupBy("cohort")
        .agg(counts_by_day.alias("by_day"))
        .withColumn(
            "days_since", explode(sequence(lit(0), period.days - 1 - col("cohort")))
        )
        .select(
            period.date_of_day("cohort").alias("cohort_date"),
            "days_since",
            col("by_day")[0].alias("cohort_size"),
            zeroifnull(try_element_at("by_day", "days_since")).alias("retained"),
        )
        .withColumn("retention", col("retained") / col("cohort_size"))
    )


def _active_days(events: DataFrame, period: Period) -> DataFrame:
    """Return distinct user and day index pairs. Rows per user are bounded by the number of days in the period."""
    period_events = filter_valid_timestamps(events.filter(has("user_id"))).filter(
        period.contains("event_ts")
    )
    return period_events.select(
        "user_id", period.day_of("event_ts").alias("day")
    ).distinct()


@dataset_job
def viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's history, starting a new session after more than 30 minutes of inactivity."""
    return sessions(read_history(spark, data_dir))


@dataset_job
def movie_completion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who started, then completed, then rated each movie."""
    return completion_funnel(read_history(spark, data_dir))


@dataset_job
def pause_resume_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number and duration of resumed pauses per movie."""
    return pause_resume_stats(read_history(spark, data_dir))


@dataset_job
def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transition counts and probabilities between a user's consecutive events on the same movie."""
    return transition_probabilities(read_history(spark, data_dir))


@dataset_job
def user_event_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bots or faulty accounts: users with at least 20 distinct events in any 60-second window."""
    return detect_bursts(read_history(spark, data_dir))


@dataset_job
def daily_active_users(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return exact daily active, rolling seven-day active and new user counts."""
    return active_users(read_history(spark, data_dir), period)


@dataset_job
def cohort_retention(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return the fraction of each day's first-time viewers who view again on each later day."""
    return retention(read_history(spark, data_dir), period)
