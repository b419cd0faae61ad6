"""The batch layer: statistics per user, per movie and per hour of day over the whole history."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, lit

from cinetally.config import Settings, create_scratch_settings
from cinetally.functions.codec import decode_messages
from cinetally.operators.summaries import (
    aggregate_table,
    aggregate_tables,
    extract_table_rows,
)
from cinetally.registry import dataset_job
from cinetally.serving.database import Database
from cinetally.serving.store import ServingStore
from cinetally.serving.tables import (
    BATCH_TABLES,
    HOURLY_STATS,
    POPULAR_MOVIES,
    RATINGS_STATS,
    USER_STATS,
    ServingTable,
)
from cinetally.sources.dataset import read_history, read_lines
from cinetally.sources.landing import MissingLandingFolder, land_lines, read_events
from cinetally.streaming.ingest import TOPIC_ARCHIVE, start_archiving
from cinetally.streaming.runner import replay_settings, await_queries
from cinetally.workspace import materialize

logger = logging.getLogger(__name__)


def run_batch(spark: SparkSession, settings: Settings) -> int:
    """Recompute the four batch tables from the landing folder, and return the number of events."""
    try:
        events = read_events(spark, settings.landing_folder)
    except MissingLandingFolder as exc:
        logger.warning("%s; the batch tables stay as they are", exc)
        return 0
    return _recompute_batch_tables(
        events, settings.landing_folder, ServingStore(spark, settings)
    )


def run_batch_from_archive(spark: SparkSession, settings: Settings) -> int:
    """Like `run_batch`, for deployments that store events only in the topic archive."""
    events = decode_messages(TOPIC_ARCHIVE.read(spark, settings))
    return _recompute_batch_tables(
        events, settings.table_folder(TOPIC_ARCHIVE.name), ServingStore(spark, settings)
    )


def _recompute_batch_tables(events: DataFrame, source: str, store: ServingStore) -> int:
    """Recompute all four batch tables and return the event count, parsing the events in a single pass.

    Tables are written only after that pass succeeds, and are left unchanged if there are no events.
    """
    summary = materialize(aggregate_tables(events, BATCH_TABLES), "batch-summary")
    event_count = (
        extract_table_rows(summary, HOURLY_STATS).agg(F.sum("event_count")).first()[0]
    )
    if not event_count:
        logger.warning("%s holds no events; the batch tables stay as they are", source)
        return 0
    logger.info("loaded %d events from %s", event_count, source)
    _store_tables(summary, store, BATCH_TABLES)
    return event_count


def rebuild_batch_tables(
    events: DataFrame,
    store: ServingStore,
    tables: Sequence[ServingTable] = BATCH_TABLES,
) -> None:
    """Overwrite the given batch tables with statistics computed in a single pass over `events`."""
    if len(tables) == 1:
        store.replace(tables[0], aggregate_table(events, tables[0]))
    else:
        _store_tables(
            materialize(aggregate_tables(events, tables), "batch-summary"),
            store,
            tables,
        )


def _store_tables(
    summary: DataFrame, store: ServingStore, tables: Sequence[ServingTable]
) -> None:
    for table in tables:
        store.replace(table, extract_table_rows(summary, table))


def _union_batch_tables(store: ServingStore) -> DataFrame:
    def read_normalized(table: ServingTable) -> DataFrame:
        renames = {table.key: "group_key", table.count_column: "total"}
        df = store.read(table.name).withColumnsRenamed(
            renames | {"avg_duration": "average", "avg_rating": "average"}
        )
        return df.select(lit(table.name).alias("table_name"), "*")

    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(read_normalized, BATCH_TABLES),
    )


@dataset_job
def batch_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's event count, count of events with a movie id (not distinct movies), and mean duration."""
    return aggregate_table(read_history(spark, data_dir), USER_STATS)


@dataset_job
def batch_popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view count of each movie with at least one view."""
    return aggregate_table(read_history(spark, data_dir), POPULAR_MOVIES)


@dataset_job
def batch_ratings_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's mean rating and rating count, across all event types."""
    return aggregate_table(read_history(spark, data_dir), RATINGS_STATS)


@dataset_job
def batch_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per UTC hour of day, sorted by hour with missing or invalid timestamps last."""
    return aggregate_table(read_history(spark, data_dir), HOURLY_STATS).orderBy(
        asc_nulls_last("hour")
    )


@dataset_job
def batch_analytics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the input files, run the batch job over them, and return the union of its four tables."""
    settings = create_scratch_settings(spark)
    land_lines(read_lines(spark, data_dir), settings.landing_folder)
    run_batch(spark, settings)
    return _union_batch_tables(ServingStore(spark, settings))


@dataset_job
def archive_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic, run the batch job over the archive, and return the union of its four tables."""
    settings = replay_settings(spark, data_dir)
    await_queries(start_archiving(spark, settings))
    run_batch_from_archive(spark, settings)
    return _union_batch_tables(ServingStore(spark, settings))


@dataset_job
def serving_database_export(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Recompute the user statistics, overwrite their table in a SQL database, and read it back.

    `database` defaults to `Database.of_session`.
    """
    database = database or Database.of_session(spark)
    database.replace(
        USER_STATS, aggregate_table(read_history(spark, data_dir), USER_STATS)
    )
    return materialize(database.read(spark, USER_STATS), "exported")
