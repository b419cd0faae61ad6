"""Readers for a recorded dataset: a folder of decoded event history, raw event lines and topic messages.

Each table is a Parquet file or folder named `NAME.parquet`.
"""

from pyspark.sql import DataFrame, SparkSession

from cinetally.schema import EVENT_SCHEMA, LINE_SCHEMA, MESSAGE_SCHEMA
from cinetally.sources.topic import EARLIEST, FolderTopic


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(EVENT_SCHEMA).parquet(f"{data_dir}/viewing_events.parquet")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LINE_SCHEMA).parquet(f"{data_dir}/event_lines.parquet")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(MESSAGE_SCHEMA).parquet(recorded_topic(data_dir).folder)


def recorded_topic(data_dir: str) -> FolderTopic:
    """Return a topic that reads the recorded messages in place, starting from the earliest."""
    return FolderTopic(f"{data_dir}/topic_messages.parquet", starting_point=EARLIEST)
