"""Streaming monitoring metrics: finalized window counts, active users, trending movies and rating alerts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_union_agg, lit, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from cinetally.config import Settings
from cinetally.functions.clock import HOUR, MINUTE, add_micros, time_bucket_start
from cinetally.functions.events import ON_TIME_TOLERANCE, has, filter_valid_timestamps
from cinetally.functions.numbers import (
    estimate_distinct_count,
    distinct_sketch,
    widen_integer,
)
from cinetally.functions.selections import RATED, VIEWS
from cinetally.operators.joins import join_lookup
from cinetally.operators.ranking import rank_order_desc, top_n_per_group
from cinetally.registry import dataset_job
from cinetally.schema import struct_of
from cinetally.serving.versions import replace_table
from cinetally.sources.dataset import read_history
from cinetally.streaming.reach import Reach
from cinetally.streaming.runner import (
    AppendedTable,
    KeyedTable,
    StreamJob,
    replay_settings,
    await_queries,
)
from cinetally.workspace import cached

PANE_DURATION = 5 * MINUTE
RANKING_SIZE = 20
# A movie needs more than this many historical ratings to have a baseline.
MIN_BASELINE_RATINGS = 10
# Alert thresholds: minimum ratings per window, and minimum deviation of their mean from the baseline, in stars.
MIN_ALERT_RATINGS = 3
ALERT_RATING_DELTA = 1

_WINDOW_FIELDS = {"window_start": TimestampType(), "window_end": TimestampType()}
_PANE_KEY_FIELDS = {"window_start": TimestampType(), "movie_id": IntegerType()}

CLOSED_WINDOWS = AppendedTable(
    "closed_windows",
    struct_of(**_WINDOW_FIELDS, event_type=StringType(), event_count=LongType()),
)
HOURLY_USERS = KeyedTable(
    "hourly_users",
    struct_of(
        **_WINDOW_FIELDS,
        event_count=LongType(),
        active_users=LongType(),
        users=BinaryType(),
    ),
    ("window_start",),
)
# Partial aggregates per movie and five-minute pane, used to derive the rankings and alerts.
VIEW_PANES = KeyedTable(
    "view_panes",
    struct_of(**_PANE_KEY_FIELDS, view_count=LongType()),
    (*_PANE_KEY_FIELDS,),
    additive=True,
)
RATING_PANES = KeyedTable(
    "rating_panes",
    struct_of(**_PANE_KEY_FIELDS, rating_sum=LongType(), rating_count=LongType()),
    (*_PANE_KEY_FIELDS,),
    additive=True,
)
TRENDING_MOVIES = KeyedTable(
    "trending_movies",
    struct_of(
        **_WINDOW_FIELDS,
        place=IntegerType(),
        movie_id=IntegerType(),
        view_count=LongType(),
    ),
    ("window_start", "place"),
)
RATING_ALERTS = KeyedTable(
    "rating_alerts",
    struct_of(
        window_start=TimestampType(),
        movie_id=IntegerType(),
        avg_rating=DoubleType(),
        rating_count=LongType(),
        baseline_rating=DoubleType(),
    ),
    ("window_start", "movie_id"),
)


def start_closed_windows(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Append per-minute counts by event type once the watermark closes the window, then evict its state.

    Events timestamped after their arrival are dropped: one bad client clock could advance the watermark by years
    and cause all subsequent events to be treated as late.
    """
    job = StreamJob(spark, settings, CLOSED_WINDOWS.name)
    counts = (
        filter_valid_timestamps(job.events())
        .filter(col("event_ts") <= col("broker_ts"))
        .withWatermark("event_ts", f"{ON_TIME_TOLERANCE} microseconds")
        .groupBy(window("event_ts", "1 minute"), "event_type")
        .agg(count("*").alias("event_count"))
    )
    return job.append_to(_with_flat_window(counts), CLOSED_WINDOWS)


def start_hourly_users(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Maintain approximate distinct user counts per hour. The state is one fixed-size HLL sketch per hour."""
    job = StreamJob(spark, settings, HOURLY_USERS.name)
    update_log = HOURLY_USERS.log(spark, settings)

    def update_hourly_users(events: DataFrame, batch_id: int) -> None:
        deltas = events.groupBy("window_start").agg(
            count("*").alias("event_count"), distinct_sketch("user_id")
        )
        with cached(deltas):
            time_filter = Reach.of(deltas, "window_start").touches("window_start")
            stored = update_log.read_touched(
                deltas.select("window_start"), batch_id, time_filter
            )
            merged = (
                stored.select("window_start", "event_count", "users")
                .union(deltas)
                .groupBy(
                    "window_start", add_micros("window_start", HOUR).alias("window_end")
                )
                .agg(
                    F.sum("event_count").alias("event_count"),
                    hll_union_agg("users").alias("users"),
                )
            )
            update_log.write(
                merged.withColumn(
                    "active_users",
                    estimate_distinct_count(merged.users, merged.event_count),
                ),
                batch_id,
            )

    events = (
        job.events()
        .filter(has("user_id"))
        .select(time_bucket_start("broker_ts", HOUR).alias("window_start"), "user_id")
    )
    return job.on_each_batch(events, update_hourly_users, reads_once=True)


def start_trending_movies(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Maintain a ranking of the most viewed movies per one-hour sliding window of arrival time.

    Views are pre-aggregated into five-minute panes, which are rolled up into windows. Counts only increase, so
    only previously ranked movies and those viewed in the current batch can make a window's new ranking. Rows are
    keyed by rank, so a movie that drops out is overwritten.
    """
    job = StreamJob(spark, settings, TRENDING_MOVIES.name)
    pane_log = VIEW_PANES.log(spark, settings)
    ranking_log = TRENDING_MOVIES.log(spark, settings)

    def update_rankings(views: DataFrame, batch_id: int) -> None:
        deltas = pane_log.write(
            views.groupBy(*_PANE_KEY_FIELDS).agg(count("*").alias("view_count")),
            batch_id,
        )
        time_filter = Reach.of(deltas, "window_start", HOUR - PANE_DURATION).touches(
            "window_start"
        )
        affected_windows = (
            _explode_sliding_windows(deltas.select("window_start").distinct())
            .select("window_start")
            .distinct()
        )
        panes = pane_log.read_touched(
            deltas.select("movie_id"), batch_id + 1, time_filter
        )
        counts = (
            join_lookup(
                _explode_sliding_windows(panes), affected_windows, ["window_start"]
            )
            .groupBy(*_WINDOW_FIELDS, "movie_id")
            .agg(F.sum("view_count").alias("view_count"))
        )
        stored_rankings = ranking_log.read_touched(
            affected_windows, batch_id, time_filter
        )
        candidates = (
            _top_movies_per_window(counts)
            .unionByName(stored_rankings)
            .groupBy(*_WINDOW_FIELDS, "movie_id")
        )
        ranking_log.write(
            _top_movies_per_window(
                candidates.agg(F.max("view_count").alias("view_count"))
            ),
            batch_id,
        )

    return job.on_each_batch(
        _assign_panes(job.events(VIEWS)), update_rankings, reads_once=True
    )


def _assign_panes(events: DataFrame, *value_columns: str) -> DataFrame:
    pane_start = time_bucket_start("broker_ts", PANE_DURATION).alias("window_start")
    return events.filter(has("movie_id")).select(pane_start, "movie_id", *value_columns)


def _explode_sliding_windows(panes: DataFrame) -> DataFrame:
    """Explode each pane into one row per one-hour sliding window that contains it."""
    return _with_flat_window(
        panes.withColumn("window", window("window_start", "1 hour", "5 minutes"))
    )


def _top_movies_per_window(counts: DataFrame) -> DataFrame:
    return top_n_per_group(
        counts,
        ["window_start"],
        rank_order_desc("view_count", "movie_id"),
        RANKING_SIZE,
    )


def start_rating_alerts(
    spark: SparkSession, settings: Settings, history: DataFrame
) -> StreamingQuery:
    """Maintain alerts for five-minute windows where a movie's mean rating deviates from its `history` baseline.

    An alert is retracted when later ratings bring the window's mean back within the threshold.
    """
    job = StreamJob(spark, settings, RATING_ALERTS.name)
    pane_log = RATING_PANES.log(spark, settings)
    alert_log = RATING_ALERTS.log(spark, settings)
    keys = list(_PANE_KEY_FIELDS)
    baselines = _store_baselines(history, settings)
    baseline_count = baselines.count()

    def update_alerts(ratings: DataFrame, batch_id: int) -> None:
        deltas = ratings.groupBy(*keys).agg(
            F.sum("rating").alias("rating_sum"), count("*").alias("rating_count")
        )
        affected_keys = pane_log.write(deltas, batch_id).select(*keys)
        time_filter = Reach.of(affected_keys, "window_start").touches("window_start")
        eligible_panes = pane_log.read_touched(
            affected_keys, batch_id + 1, time_filter
        ).filter(col("rating_count") >= MIN_ALERT_RATINGS)
        evaluated_panes = join_lookup(
            eligible_panes, baselines, ["movie_id"], lookup_rows=baseline_count
        ).withColumns(
            {
                "avg_rating": col("rating_sum") / col("rating_count"),
                "baseline_rating": col("past_sum") / col("past_count"),
                "deleted": ~_deviates_from_baseline(),
            }
        )
        active_alerts = alert_log.read_touched(affected_keys, batch_id, time_filter)
        candidates = evaluated_panes.join(
            active_alerts.select(*keys, lit(True).alias("is_standing")), keys, "left"
        )
        alert_log.write(
            candidates.filter(~col("deleted") | col("is_standing")), batch_id
        )

    return job.on_each_batch(
        _assign_panes(job.events(RATED), "rating"), update_alerts, reads_once=True
    )


def _store_baselines(history: DataFrame, settings: Settings) -> DataFrame:
    baselines = (
        history.filter(has("movie_id", "rating"))
        .groupBy("movie_id")
        .agg(F.sum("rating").alias("past_sum"), count("*").alias("past_count"))
        .filter(col("past_count") > MIN_BASELINE_RATINGS)
    )
    return replace_table(baselines, settings.table_folder("rating_baselines"))


def _deviates_from_baseline() -> Column:
    """Compare the means by cross-multiplying, since rounding could hide a difference of exactly one star."""
    scaled_diff = widen_integer("rating_sum") * widen_integer(
        "past_count"
    ) - widen_integer("past_sum") * widen_integer("rating_count")
    return (
        F.abs(scaled_diff)
        >= widen_integer("rating_count")
        * widen_integer("past_count")
        * ALERT_RATING_DELTA
    )


def _with_flat_window(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"window_start": col("window.start"), "window_end": col("window.end")}
    ).drop("window")


@dataset_job
def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final event counts per type and minute, emitted after a ten-minute watermark delay."""
    settings = replay_settings(spark, data_dir)
    await_queries(start_closed_windows(spark, settings))
    return CLOSED_WINDOWS.read(spark, settings)


@dataset_job
def stream_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count and approximate distinct user count per arrival hour."""
    settings = replay_settings(spark, data_dir)
    await_queries(start_hourly_users(spark, settings))
    return HOURLY_USERS.read(spark, settings).drop("users")


@dataset_job
def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 movies by views for each one-hour window, sliding every five minutes."""
    settings = replay_settings(spark, data_dir)
    await_queries(start_trending_movies(spark, settings))
    return TRENDING_MOVIES.read(spark, settings)


@dataset_job
def stream_rating_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return windows where a movie's mean rating is at least one star from its baseline, as in review bombing."""
    settings = replay_settings(spark, data_dir)
    await_queries(start_rating_alerts(spark, settings, read_history(spark, data_dir)))
    return RATING_ALERTS.read(spark, settings)
