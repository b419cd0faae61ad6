"""Streaming ingestion jobs that decode, archive, deduplicate or route events by lateness."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from cinetally.config import Settings
from cinetally.functions.clock import (
    HOUR,
    micros_between,
    time_bucket_start,
    utc_date,
    utc_hour,
)
from cinetally.functions.events import ON_TIME_TOLERANCE, has, with_event_timestamp
from cinetally.periods import LIVE_MIDDAY
from cinetally.registry import dataset_job
from cinetally.schema import EVENT_COLUMNS, EVENT_SCHEMA, MESSAGE_SCHEMA, struct_of
from cinetally.session import task_count
from cinetally.sources.landing import watch_events
from cinetally.sources.topic import LATEST
from cinetally.streaming.runner import (
    AppendedTable,
    BatchedTable,
    KeyedTable,
    StreamJob,
    TablePartition,
    replay_settings,
    await_queries,
)

_POSITION_SCHEMA = struct_of(
    msg_partition=IntegerType(), msg_offset=LongType(), broker_ts=TimestampType()
)

DECODED_EVENTS = AppendedTable(
    "decoded_events", StructType([*_POSITION_SCHEMA, *EVENT_SCHEMA])
)
TOPIC_ARCHIVE = AppendedTable(
    "topic_archive",
    StructType([*MESSAGE_SCHEMA, *struct_of(date=DateType(), hour=IntegerType())]),
    ("date", "hour"),
)
ROUTED_MESSAGES = AppendedTable(
    "routed_messages",
    StructType(
        [
            *MESSAGE_SCHEMA,
            *struct_of(
                event_id=StringType(), lag_micros=LongType(), route=StringType()
            ),
        ]
    ),
    ("route",),
)
LANDED_EVENTS = BatchedTable(
    "landed_events",
    StructType(
        [
            *EVENT_SCHEMA,
            *struct_of(
                source_file=StringType(),
                event_ts=TimestampType(),
                event_date=DateType(),
            ),
        ]
    ),
    ("event_date",),
)
DEDUPLICATED = AppendedTable(
    "deduplicated",
    StructType([*EVENT_SCHEMA, *MESSAGE_SCHEMA, *struct_of(outcome=StringType())]),
    ("outcome",),
)
UNIQUE_EVENTS = TablePartition(DEDUPLICATED, "outcome = 'unique'", EVENT_SCHEMA)
UNIDENTIFIED_MESSAGES = TablePartition(
    DEDUPLICATED, "outcome = 'unidentified'", MESSAGE_SCHEMA
)
CONSUMED_OFFSETS = KeyedTable(
    "consumed_offsets",
    struct_of(
        msg_partition=IntegerType(),
        message_count=LongType(),
        first_offset=LongType(),
        last_offset=LongType(),
    ),
    ("msg_partition",),
)


def start_decoding(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Append one typed event per message. Malformed messages decode to nulls without failing the query."""
    job = StreamJob(spark, settings, DECODED_EVENTS.name)
    return job.append_to(job.events(), DECODED_EVENTS)


def start_archiving(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Archive each raw message exactly once, partitioned by arrival date and hour."""
    job = StreamJob(spark, settings, TOPIC_ARCHIVE.name)
    messages = job.messages().withColumns(
        {"date": utc_date("broker_ts"), "hour": utc_hour("broker_ts")}
    )
    return job.append_to(messages, TOPIC_ARCHIVE)


def start_routing(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Route each message to a partition by lateness: untimed, ahead, punctual or late.

    The four partitions are committed atomically, so a restart cannot duplicate or lose a message.
    """
    job = StreamJob(spark, settings, ROUTED_MESSAGES.name)
    lag = micros_between("event_ts", "broker_ts")
    route = (
        when(lag < 0, "ahead")
        .when(lag <= ON_TIME_TOLERANCE, "punctual")
        .when(lag > ON_TIME_TOLERANCE, "late")
    )
    routed = with_event_timestamp(job.events()).withColumns(
        {"lag_micros": lag, "route": route.otherwise("untimed")}
    )
    return job.append_to(routed, ROUTED_MESSAGES)


def start_deduplication(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Deduplicate events, however late the duplicates arrive, and quarantine messages without an event ID.

    Duplicates are first dropped within salted groups to limit skew, so a hot event reaches its final task only
    once per salt. Both outputs share one read of the topic and are committed atomically.
    """
    job = StreamJob(spark, settings, DEDUPLICATED.name)
    has_event_id = has("event_id")
    # Quarantined messages keep their partition and offset, so they are never dropped as duplicates.
    quarantine_columns = [
        when(~has_event_id, col(name)).alias(name) for name in MESSAGE_SCHEMA.names
    ]
    salt = pmod(xxhash64("msg_partition", "msg_offset"), lit(task_count(spark))).alias(
        "salt"
    )
    outcome = when(has_event_id, "unique").otherwise("unidentified").alias("outcome")
    salted = job.events().select(*EVENT_COLUMNS, *quarantine_columns, outcome, salt)
    return job.append_to(
        salted.dropDuplicates().drop("salt").dropDuplicates(), DEDUPLICATED
    )


def start_file_loading(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Ingest each new file in the landing directory once, partitioning its events by event date."""
    events = watch_events(
        spark, settings.landing_folder, settings.stream.landed_bytes_per_batch
    )
    events = with_event_timestamp(events).withColumn("event_date", utc_date("event_ts"))
    return StreamJob(spark, settings, LANDED_EVENTS.name).append_balanced(
        events, LANDED_EVENTS
    )


def load_stats_by_date(spark: SparkSession, settings: Settings) -> DataFrame:
    """Return file ingestion stats per event date: event count, source file count and event time range."""
    return (
        LANDED_EVENTS.read(spark, settings)
        .groupBy("event_date")
        .agg(
            count("*").alias("event_count"),
            count_distinct("source_file").alias("file_count"),
            F.min("event_ts").alias("first_time"),
            F.max("event_ts").alias("last_time"),
        )
    )


def start_offset_accounting(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Track the consumed message count and offset range per partition."""
    job = StreamJob(spark, settings, CONSUMED_OFFSETS.name)
    offset_stats = job.messages().groupBy("msg_partition").agg(*_offset_aggregates())
    return job.upsert_into(offset_stats, CONSUMED_OFFSETS)


def _offset_aggregates() -> list[Column]:
    return [
        count("*").alias("message_count"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    ]


@dataset_job
def decode_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic stream into typed events with their partition, offset and arrival time."""
    settings = replay_settings(spark, data_dir)
    await_queries(start_decoding(spark, settings))
    return DECODED_EVENTS.read(spark, settings)


@dataset_job
def archive_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic for the batch layer and summarize the archive by hour and partition."""
    settings = replay_settings(spark, data_dir)
    await_queries(start_archiving(spark, settings))
    return (
        TOPIC_ARCHIVE.read(spark, settings)
        .groupBy(
            time_bucket_start("broker_ts", HOUR).alias("arrival_hour"), "msg_partition"
        )
        .agg(
            *_offset_aggregates(),
            F.sum(zeroifnull(octet_length("msg_value"))).alias("value_bytes")
        )
    )


@dataset_job
def stream_late_event_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the topic's messages by lateness and return each message's lag and route."""
    settings = replay_settings(spark, data_dir)
    await_queries(start_routing(spark, settings))
    routed = ROUTED_MESSAGES.read(spark, settings)
    return routed.select(
        "msg_partition", "msg_offset", "event_id", "lag_micros", "route"
    )


@dataset_job
def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's events with exact duplicates removed. An amended event counts as distinct."""
    settings = replay_settings(spark, data_dir)
    await_queries(start_deduplication(spark, settings))
    return UNIQUE_EVENTS.read(spark, settings)


@dataset_job
def stream_start_from_latest(
    spark: SparkSession, data_dir: str, subscribed_at: datetime = LIVE_MIDDAY
) -> DataFrame:
    """Consume from the latest offsets as of `subscribed_at` and return counts and offset ranges per partition."""
    settings = replay_settings(spark, data_dir)
    settings = replace(
        settings,
        topic=replace(
            settings.topic, starting_point=LATEST, subscribed_at=subscribed_at
        ),
    )
    await_queries(start_offset_accounting(spark, settings))
    return CONSUMED_OFFSETS.read(spark, settings)
