"""Streaming layer: aggregate views, user activity, event types and ratings in tumbling windows."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from cinetally.config import TimeSemantics, Settings
from cinetally.functions.events import with_event_timestamp
from cinetally.operators.summaries import (
    explode_group_keys,
    aggregate_by_group_key,
    extract_table_rows,
)
from cinetally.registry import dataset_job
from cinetally.serving.store import ServingStore
from cinetally.serving.tables import (
    EVENT_DISTRIBUTION,
    LIVE_RATINGS,
    MOVIE_VIEWS,
    STREAM_TABLES,
    USER_ACTIVITY,
    ServingTable,
)
from cinetally.streaming.reach import Reach
from cinetally.streaming.runner import StreamJob, replay_settings, await_queries
from cinetally.workspace import cached


def start_window_tables(
    spark: SparkSession,
    settings: Settings,
    tables: Sequence[ServingTable] = STREAM_TABLES,
    store: ServingStore | None = None,
) -> StreamingQuery:
    """Start the streaming query that updates the windowed serving tables.

    A single query writes all tables, so the topic is read and decoded once and the tables advance and stop
    together. The time semantics and the set of tables must not change across restarts.

    The stored windows are the only state: each micro-batch adds its counts to the affected windows. Memory use
    therefore stays bounded, no watermark is needed, and late or future-dated events are always counted.
    """
    job = StreamJob(spark, settings, "window_tables")
    store = store or ServingStore(spark, settings)
    selections = [table.selection for table in tables]
    events = job.events(*selections) if all(selections) else job.events()
    match settings.stream.clock:
        case TimeSemantics.EVENT:
            events = with_event_timestamp(events)
            time_column = "event_ts"
        case TimeSemantics.ARRIVAL:
            time_column = "broker_ts"
        case TimeSemantics.PROCESSING:
            events = events.withColumn("now", current_timestamp())
            time_column = "now"

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        agg_df = aggregate_by_group_key(batch_df, tables)
        with_job_group = inheritable_thread_target(spark)
        skip_cache = batch_id == 0 and len(tables) == 1
        with (
            nullcontext() if skip_cache else cached(agg_df),
            ThreadPoolExecutor(len(tables)) as pool,
        ):
            window_filter = (
                Reach.of(agg_df, "window_end") if batch_id else Reach()
            ).touches("window_end")
            # Each write inherits the query's job group, so stopping the query cancels it.
            futures = [
                pool.submit(
                    with_job_group(store.add),
                    table,
                    extract_table_rows(agg_df, table),
                    batch_id,
                    window_filter,
                )
                for table in tables
            ]
            for future in futures:
                future.result()

    return job.on_each_batch(
        explode_group_keys(events, tables, time_column), upsert_batch, reads_once=True
    )


def union_window_tables(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Union the four window tables into a common schema, loading each by name with `read_table`."""

    def read_normalized(table: ServingTable) -> DataFrame:
        return read_table(table.name).select(
            lit(table.name).alias("table_name"),
            *table.window_columns,
            col(table.key).cast("string").alias("group_key"),
            col(table.count_column).alias("total"),
            (
                col("avg_rating") if table is LIVE_RATINGS else lit(None).cast("double")
            ).alias("avg_rating"),
        )

    return reduce(DataFrame.union, map(read_normalized, STREAM_TABLES))


def replay_into_store(
    spark: SparkSession,
    data_dir: str,
    time_semantics: TimeSemantics,
    *tables: ServingTable,
) -> ServingStore:
    """Replay the full recorded topic into the window tables of a scratch store and return the store."""
    settings = replay_settings(spark, data_dir, time_semantics)
    await_queries(start_window_tables(spark, settings, tables))
    return ServingStore(spark, settings)


@dataset_job
def stream_analytics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job with arrival-time windows and return the union of its four tables."""
    return union_window_tables(
        replay_into_store(spark, data_dir, TimeSemantics.ARRIVAL, *STREAM_TABLES).read
    )


@dataset_job
def stream_movie_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per movie in one-minute event-time windows, which are reproducible on replay."""
    return replay_into_store(spark, data_dir, TimeSemantics.EVENT, MOVIE_VIEWS).read(
        MOVIE_VIEWS.name
    )


@dataset_job
def stream_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per user in one-minute event-time windows."""
    return replay_into_store(spark, data_dir, TimeSemantics.EVENT, USER_ACTIVITY).read(
        USER_ACTIVITY.name
    )


@dataset_job
def stream_event_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per raw (unnormalized) event type in one-minute event-time windows."""
    return replay_into_store(
        spark, data_dir, TimeSemantics.EVENT, EVENT_DISTRIBUTION
    ).read(EVENT_DISTRIBUTION.name)


@dataset_job
def stream_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average rating and rating count per movie in five-minute event-time windows."""
    return replay_into_store(spark, data_dir, TimeSemantics.EVENT, LIVE_RATINGS).read(
        LIVE_RATINGS.name
    )


@dataset_job
def stream_wall_clock_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum event counts per type across one-minute processing-time windows, ignoring producer timestamps."""
    windows = replay_into_store(
        spark, data_dir, TimeSemantics.PROCESSING, EVENT_DISTRIBUTION
    ).read(EVENT_DISTRIBUTION.name)
    return windows.groupBy("event_type").agg(F.sum("event_count").alias("total_events"))
