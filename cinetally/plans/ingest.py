"""Move events between the history, the landing folder and the topic."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from cinetally.config import Settings, create_scratch_settings
from cinetally.functions.codec import decode_messages, encode_messages
from cinetally.registry import dataset_job
from cinetally.schema import EVENT_COLUMNS
from cinetally.serving.versions import replace_table
from cinetally.sources.dataset import read_history, read_lines
from cinetally.sources.landing import land_events, land_lines, read_events
from cinetally.sources.topic import FolderTopic

logger = logging.getLogger(__name__)


def convert_landed_events(spark: SparkSession, settings: Settings) -> DataFrame:
    """Convert the landing folder's events to Parquet so that downstream jobs avoid reparsing the JSON."""
    observation = Observation()
    events = read_events(spark, settings.landing_folder).observe(
        observation, count("*").alias("events")
    )
    typed_events = replace_table(events, settings.table_folder("typed_events"))
    logger.info(
        "read %d events from %s", observation.get["events"], settings.landing_folder
    )
    return typed_events


def publish_events(events: DataFrame, settings: Settings) -> None:
    """Publish all events to the configured topic."""
    if settings.topic is None:
        raise ValueError("publishing needs a topic in the settings")
    settings.topic.publish(encode_messages(events))


@dataset_job
def read_landed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the input files and read them as typed events, keeping malformed lines as nulls."""
    settings = create_scratch_settings(spark)
    land_lines(read_lines(spark, data_dir), settings.landing_folder)
    return convert_landed_events(spark, settings)


@dataset_job
def land_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history into the landing folder as JSON lines, and read it back as the batch job would."""
    settings = create_scratch_settings(spark)
    land_events(read_history(spark, data_dir), settings.landing_folder)
    return read_events(spark, settings.landing_folder)


@dataset_job
def publish_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history to a folder-backed topic, and return each stored message with its decoded event."""
    settings = create_scratch_settings(spark)
    topic = FolderTopic(settings.folder("topic"))
    publish_events(read_history(spark, data_dir), replace(settings, topic=topic))
    message_columns = [
        col(name).cast("string").alias(name) for name in ("msg_key", "msg_value")
    ]
    return decode_messages(topic.read(spark)).select(*message_columns, *EVENT_COLUMNS)
