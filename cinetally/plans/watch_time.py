"""Sessionize player events into playbacks and compute the actual played and paused time of each."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, struct, unix_micros, when

from cinetally.config import Settings, create_scratch_settings
from cinetally.functions.clock import HOUR, SECOND, micros_between
from cinetally.functions.events import has, filter_valid_timestamps, event_type_index
from cinetally.operators.sequences import (
    adaptive_time_bucket,
    with_leads,
    with_next_match,
)
from cinetally.operators.skew import HotKeys
from cinetally.registry import dataset_job
from cinetally.schema import PLAYBACK_TYPES
from cinetally.serving.versions import replace_table
from cinetally.sources.dataset import read_history
from cinetally.workspace import materialize

# Inactivity timeout after which a playback is considered abandoned.
MAX_PLAYBACK_GAP = 4 * HOUR

_USER_MOVIE_KEYS = ["user_id", "movie_id"]
_ORDER_COLUMNS = ["event_ts", "step"]
_VIEW, _PAUSE, _RESUME, _COMPLETE = range(len(PLAYBACK_TYPES))


def playbacks(events: DataFrame) -> DataFrame:
    """Sessionize events by user and movie into one row per view, ending on completion, the next view or a timeout.

    Each event is grouped by the first end event at or after it. Sessions that do not start with a view are dropped.
    """
    playback_events = events.filter(
        has(*_USER_MOVIE_KEYS) & col("event_type").isin(*PLAYBACK_TYPES)
    )
    steps = filter_valid_timestamps(playback_events).select(
        *_USER_MOVIE_KEYS, "event_ts", event_type_index().alias("step")
    )
    return HotKeys.of(playback_events, _USER_MOVIE_KEYS).split(
        steps, ordinary=_build_playbacks_by_key, hot=_build_playbacks_by_time_bucket
    )


def write_playbacks(events: DataFrame, settings: Settings) -> DataFrame:
    """Build playbacks from the events and overwrite the `playbacks` table."""
    return replace_table(playbacks(events), settings.table_folder("playbacks"))


def _build_playbacks_by_key(steps: DataFrame) -> DataFrame:
    desc_window = Window.partitionBy(*_USER_MOVIE_KEYS).orderBy(
        *map(desc, _ORDER_COLUMNS)
    )
    with_next_event = steps.distinct().withColumn(
        "next_1", lag(struct(*_ORDER_COLUMNS)).over(desc_window)
    )
    return _aggregate_playbacks(
        with_next_event.withColumn(
            "next_match", F.min(when(_is_playback_end(), _turn())).over(desc_window)
        )
    )


def _build_playbacks_by_time_bucket(steps: DataFrame) -> DataFrame:
    time_bucket = adaptive_time_bucket(steps, _USER_MOVIE_KEYS, unix_micros("event_ts"))
    with_next_event = with_leads(
        steps.distinct(), _USER_MOVIE_KEYS, _ORDER_COLUMNS, time_bucket
    )
    with_end_flag = materialize(
        with_next_event.withColumns({"turn": _turn(), "closes": _is_playback_end()}),
        "playback-steps",
    )
    return _aggregate_playbacks(
        with_next_match(with_end_flag, _USER_MOVIE_KEYS, "turn", "closes", time_bucket)
    )


def _turn() -> Column:
    """Return a numeric sort key that orders events by timestamp, then by event type."""
    return unix_micros("event_ts") * len(PLAYBACK_TYPES) + col("step")


def _is_playback_end() -> Column:
    next_starts_session = (col("next_1.step") == _VIEW) | (
        micros_between("event_ts", "next_1.event_ts") > MAX_PLAYBACK_GAP
    )
    return (col("step") == _COMPLETE) | col("next_1").isNull() | next_starts_session


def _aggregate_playbacks(steps: DataFrame) -> DataFrame:
    def sum_seconds(condition: Column) -> Column:
        return (
            F.sum(
                when(
                    condition & ~_is_playback_end(),
                    micros_between("event_ts", "next_1.event_ts"),
                ).otherwise(0)
            )
            / SECOND
        )

    return (
        steps.groupBy(*_USER_MOVIE_KEYS, "next_match")
        .agg(
            F.min("event_ts").alias("started_at"),
            F.max("event_ts").alias("ended_at"),
            (F.max("step") == _COMPLETE).alias("completed"),
            sum_seconds(col("step") != _PAUSE).alias("played_seconds"),
            sum_seconds(col("step") == _PAUSE).alias("paused_seconds"),
            (F.min("step") == _VIEW).alias("was_viewed"),
        )
        .filter("was_viewed")
        .drop("next_match", "was_viewed")
    )


@dataset_job
def playback_watch_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each playback with its played and paused seconds, for use in watch-time reports."""
    return write_playbacks(
        read_history(spark, data_dir), create_scratch_settings(spark)
    )
