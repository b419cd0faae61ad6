"""Batch and streaming jobs, registered by their CLI names.

Each job takes `(spark, settings)`. Streaming jobs return the started query.
"""

import logging
from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cinetally.config import Settings
from cinetally.models.recommendations import write_recommendations
from cinetally.models.up_next import start_up_next, train_up_next
from cinetally.plans.batch import run_batch, run_batch_from_archive
from cinetally.plans.handover import LayeredViews
from cinetally.plans.history import (
    DailyViews,
    EventHistory,
    start_user_statistics,
    write_master_dataset,
)
from cinetally.plans.ingest import convert_landed_events
from cinetally.plans.layers import roll_up_ratings
from cinetally.plans.quality import validate_lines
from cinetally.plans.serving import export_tables
from cinetally.plans.watch_time import write_playbacks
from cinetally.serving.store import ServingStore
from cinetally.sources.landing import read_events, read_numbered_lines
from cinetally.streaming import ingest, monitors, playback, windows

logger = logging.getLogger(__name__)


def _read_landed_events(spark: SparkSession, settings: Settings) -> DataFrame:
    return read_events(spark, settings.landing_folder)


def _read_landed_lines(spark: SparkSession, settings: Settings) -> DataFrame:
    return read_numbered_lines(spark, settings.landing_folder)


def validate(spark: SparkSession, settings: Settings) -> None:
    """Split the landed lines into accepted events and quarantined lines."""
    validate_lines(_read_landed_lines(spark, settings), settings)


def dedupe(spark: SparkSession, settings: Settings) -> None:
    """Deduplicate the landed events by event id and write the master dataset."""
    write_master_dataset(convert_landed_events(spark, settings), settings)


def merge(spark: SparkSession, settings: Settings) -> None:
    """Merge the landed lines into the stored event history by event id."""
    EventHistory(spark, settings).merge(_read_landed_lines(spark, settings))


def snapshot(spark: SparkSession, settings: Settings) -> None:
    """Compact the merged changes into a new snapshot of the event history."""
    EventHistory(spark, settings).take_snapshot()


def count_daily_views(spark: SparkSession, settings: Settings) -> None:
    """Rebuild the daily views table from the stored event history."""
    DailyViews(spark, settings).create(EventHistory(spark, settings).read())


def backfill(spark: SparkSession, settings: Settings) -> None:
    """Backfill the daily views table with landed views missing from the event history."""
    DailyViews(spark, settings).backfill(
        EventHistory(spark, settings).read(), _read_landed_lines(spark, settings)
    )


def recommend(spark: SparkSession, settings: Settings) -> None:
    """Train on the landed events and overwrite every user's recommendations."""
    write_recommendations(_read_landed_events(spark, settings), settings)


def roll_up(spark: SparkSession, settings: Settings) -> None:
    """Roll up the streaming rating windows into hourly and daily aggregates."""
    roll_up_ratings(ServingStore(spark, settings))


def compact(spark: SparkSession, settings: Settings) -> None:
    """Compact the window tables to one row per window and key. Their stream must be stopped."""
    store = ServingStore(spark, settings)
    store.compact()
    for folder in store.superseded():
        logger.info("%s is no longer read and may be deleted", folder.uri)


def export(spark: SparkSession, settings: Settings) -> None:
    """Export all eight serving tables to the configured database, e.g. for an initial load."""
    if settings.database is None:
        raise ValueError("exporting needs a database in the settings")
    export_tables(ServingStore(spark, settings), settings.database)


def rebuild_playbacks(spark: SparkSession, settings: Settings) -> None:
    """Rebuild the playbacks table from the landed events."""
    write_playbacks(_read_landed_events(spark, settings), settings)


def learn_up_next(spark: SparkSession, settings: Settings) -> None:
    """Retrain the up-next recommendation model on the landed events."""
    train_up_next(_read_landed_events(spark, settings), settings)


def hand_over(spark: SparkSession, settings: Settings) -> None:
    """Count landed views for all completed UTC days and drop those days' per-minute streaming counts."""
    midnight = datetime.combine(datetime.now(UTC), time(), UTC)
    LayeredViews(spark, settings).hand_over(
        _read_landed_events(spark, settings), midnight
    )


def start_live_views(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Count views per minute since the last batch cutoff, storing earlier views separately."""
    return LayeredViews(spark, settings).start()


def start_alerts(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Maintain alerts for movies whose live ratings deviate from their baseline in the landed events."""
    return monitors.start_rating_alerts(
        spark, settings, _read_landed_events(spark, settings)
    )


def start_user_totals(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Maintain per-user statistics over the landed events and all subsequent messages."""
    return start_user_statistics(spark, settings, _read_landed_events(spark, settings))


BATCH_JOBS = {
    "statistics": run_batch,
    "archive-statistics": run_batch_from_archive,
    "convert": convert_landed_events,
    "validate": validate,
    "dedupe": dedupe,
    "merge": merge,
    "snapshot": snapshot,
    "daily-views": count_daily_views,
    "backfill": backfill,
    "recommend": recommend,
    "rollup": roll_up,
    "compact": compact,
    "export": export,
    "playbacks": rebuild_playbacks,
    "up-next": learn_up_next,
    "hand-over": hand_over,
}
STREAM_JOBS = {
    "windows": windows.start_window_tables,
    "decode": ingest.start_decoding,
    "archive": ingest.start_archiving,
    "route": ingest.start_routing,
    "dedupe": ingest.start_deduplication,
    "files": ingest.start_file_loading,
    "offsets": ingest.start_offset_accounting,
    "sessions": playback.start_sessions,
    "continue-watching": playback.start_continue_watching,
    "completions": playback.start_view_completions,
    "closed-windows": monitors.start_closed_windows,
    "users": monitors.start_hourly_users,
    "trending": monitors.start_trending_movies,
    "alerts": start_alerts,
    "user-totals": start_user_totals,
    "up-next": start_up_next,
    "live-views": start_live_views,
}
