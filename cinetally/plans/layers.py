"""Merge and reconcile the batch and live layers, and roll up live windows for long-term storage.

The layers are combined with a union followed by an aggregation. Unlike a join, this treats null keys
from both sides as one group and needs only a single shuffle.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    rint,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from cinetally.config import TimeSemantics
from cinetally.functions.clock import DAY, HOUR, time_bucket_start
from cinetally.functions.codec import decode_messages
from cinetally.functions.events import is_view, filter_valid_timestamps
from cinetally.functions.selections import VIEWS
from cinetally.periods import LAYER_CUTOFF, REPORT_PERIOD, Period
from cinetally.plans.batch import rebuild_batch_tables
from cinetally.registry import dataset_job
from cinetally.serving.store import ServingStore
from cinetally.serving.tables import (
    LIVE_RATINGS,
    MOVIE_VIEWS,
    POPULAR_MOVIES,
    RATINGS_STATS,
    USER_ACTIVITY,
    USER_STATS,
    ServingTable,
)
from cinetally.serving.versions import replace_table
from cinetally.sources.dataset import read_history, read_messages
from cinetally.streaming.windows import replay_into_store


def merge_movie_stats(store: ServingStore, cutoff: datetime) -> DataFrame:
    """Merge views and ratings per movie from batch tables ending at `cutoff` and the live windows from then on."""
    rating_columns = ("movie_id", "rating_count", _rating_sum())
    partial_aggregates = _union_by_name(
        store.read(POPULAR_MOVIES.name).select(
            "movie_id", col("view_count").alias("batch_views")
        ),
        _read_windows_since(store, MOVIE_VIEWS, cutoff).select(
            "movie_id", col("view_count").alias("live_views")
        ),
        store.read(RATINGS_STATS.name).select(*rating_columns),
        _read_windows_since(store, LIVE_RATINGS, cutoff).select(*rating_columns),
    )
    return (
        partial_aggregates.groupBy("movie_id")
        .agg(*_sum_columns("batch_views", "live_views", "rating_count", "rating_sum"))
        .select(
            "movie_id",
            "batch_views",
            "live_views",
            (col("batch_views") + col("live_views")).alias("total_views"),
            "rating_count",
            try_divide("rating_sum", "rating_count").alias("avg_rating"),
        )
    )


def merge_user_activity(store: ServingStore, cutoff: datetime) -> DataFrame:
    """Merge event counts per user from the batch table and the live windows starting at or after `cutoff`."""
    batch = store.read(USER_STATS.name).select(
        "user_id", col("total_events").alias("batch_events")
    )
    live = _read_windows_since(store, USER_ACTIVITY, cutoff).withColumnRenamed(
        "activity_count", "live_events"
    )
    return (
        _union_by_name(batch, live)
        .withColumn("total_events", coalesce("batch_events", "live_events"))
        .groupBy("user_id")
        .agg(
            *_sum_columns("batch_events", "live_events", "total_events"),
            F.max("window_start").alias("last_live_window"),
        )
    )


def compare_views(
    batch_events: DataFrame, live_events: DataFrame, period: Period
) -> DataFrame:
    """Compare batch and live view counts per hour and movie, recording the result in `verdict`."""

    def select_views(events: DataFrame, count_column: str) -> DataFrame:
        period_views = filter_valid_timestamps(events.filter(is_view())).filter(
            period.contains("event_ts")
        )
        return period_views.select(
            time_bucket_start("event_ts", HOUR).alias("hour_start"),
            "movie_id",
            lit(1).alias(count_column),
        )

    batch_count = col("batch_views")
    live_count = col("live_views")
    verdict = (
        when(batch_count == live_count, "equal")
        .when(live_count == 0, "batch_only")
        .when(batch_count == 0, "live_only")
    )
    return (
        _union_by_name(
            select_views(batch_events, "batch_views"),
            select_views(live_events, "live_views"),
        )
        .groupBy("hour_start", "movie_id")
        .agg(*_sum_columns("batch_views", "live_views"))
        .withColumn("verdict", verdict.otherwise("differs"))
    )


def roll_up_ratings(store: ServingStore) -> DataFrame:
    """Write hourly and daily rollups of the five-minute rating windows, weighted by rating count."""
    periods = [
        struct(
            lit(grain).alias("grain"),
            time_bucket_start("window_start", bucket_size).alias("period_start"),
        )
        for grain, bucket_size in (("hour", HOUR), ("day", DAY))
    ]
    rollups = (
        store.read(LIVE_RATINGS.name)
        .select("movie_id", "rating_count", _rating_sum(), inline(array(*periods)))
        .groupBy("grain", "period_start", "movie_id")
        .agg(
            (F.sum("rating_sum") / F.sum("rating_count")).alias("avg_rating"),
            F.sum("rating_count").alias("rating_count"),
            count("*").alias("window_count"),
        )
    )
    return replace_table(
        rollups, store.settings.table_folder("rating_rollups"), "grain"
    )


def _read_windows_since(
    store: ServingStore, table: ServingTable, cutoff: datetime
) -> DataFrame:
    if cutoff.timestamp() % (60 * table.window_minutes):
        raise ValueError(
            f"the cut-off {cutoff} would split a {table.window_minutes}-minute window of {table.name}"
        )
    return store.read(table.name).filter(col("window_start") >= cutoff)


def _rating_sum() -> Column:
    """Recover the rating sum from the stored mean and count. Ratings are integers, so rounding makes it exact."""
    return rint(col("avg_rating") * col("rating_count")).alias("rating_sum")


def _union_by_name(first: DataFrame, *others: DataFrame) -> DataFrame:
    return (
        first.unionByName(_union_by_name(*others), allowMissingColumns=True)
        if others
        else first
    )


def _sum_columns(*columns: str) -> list[Column]:
    return [zeroifnull(F.sum(column)).alias(column) for column in columns]


@dataset_job
def merged_movie_stats(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAYER_CUTOFF
) -> DataFrame:
    """Return current views and ratings per movie, splitting the layers by event time to avoid double counting."""
    store = replay_into_store(
        spark, data_dir, TimeSemantics.EVENT, MOVIE_VIEWS, LIVE_RATINGS
    )
    history = filter_valid_timestamps(read_history(spark, data_dir)).filter(
        col("event_ts") < cutoff
    )
    rebuild_batch_tables(history, store, (POPULAR_MOVIES, RATINGS_STATS))
    return merge_movie_stats(store, cutoff)


@dataset_job
def reconcile_layers(
    spark: SparkSession, data_dir: str, day: date = REPORT_PERIOD.last_day
) -> DataFrame:
    """Compare view counts in the history and the topic on a day both cover, to find missing or duplicate events."""
    live_events = decode_messages(read_messages(spark, data_dir), VIEWS)
    return compare_views(read_history(spark, data_dir), live_events, Period(day, day))


@dataset_job
def rollup_rating_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the live five-minute windows into hourly and daily ratings per movie."""
    return roll_up_ratings(
        replay_into_store(spark, data_dir, TimeSemantics.EVENT, LIVE_RATINGS)
    )
