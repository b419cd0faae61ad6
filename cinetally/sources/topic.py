"""Live topic sources: Kafka, or a Parquet directory with the same schema.

Both return `MESSAGE_SCHEMA`, so jobs are source-agnostic. The starting point applies only
to jobs without a checkpoint.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    when,
)

from cinetally.operators.joins import broadcast_if_small
from cinetally.schema import MESSAGE_SCHEMA
from cinetally.sources.files import (
    READER_GRACE_PERIOD,
    Folder,
    overwrite_parquet,
    read_if_present,
)

EARLIEST = "earliest"
LATEST = "latest"

# Maps message columns to their names in Spark's Kafka connector.
_KAFKA_COLUMN_NAMES = {
    "msg_offset": "offset",
    "msg_partition": "partition",
    "broker_ts": "timestamp",
    "msg_key": "key",
    "msg_value": "value",
}


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. `client_options` are Kafka client properties, such as `security.protocol`."""

    bootstrap_servers: str
    name: str
    starting_point: str = LATEST
    max_messages_per_batch: int | None = 50_000_000
    client_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        _validate_starting_point(self.starting_point)

    def reader_options(self) -> dict[str, str]:
        options = {
            **self._connection(),
            "subscribe": self.name,
            "startingOffsets": self.starting_point,
        }
        if self.max_messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_messages_per_batch)
        return options

    def writer_options(self) -> dict[str, str]:
        return {**self._connection(), "topic": self.name}

    def subscribe(self, spark: SparkSession, checkpoint_path: str) -> DataFrame:
        """Return the message stream. The connector stores its starting offsets in the checkpoint."""
        # Split offset ranges into at least one task per core so that a hot partition does not lag.
        reader = spark.readStream.format("kafka").option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        return from_kafka_records(reader.options(**self.reader_options()).load())

    def publish(self, messages: DataFrame) -> None:
        """Publish `msg_key` and `msg_value` with at-least-once delivery."""
        to_kafka_records(messages).write.format("kafka").options(
            **self.writer_options()
        ).save()

    def _connection(self) -> dict[str, str]:
        options = {"bootstrap.servers": self.bootstrap_servers, **self.client_options}
        return {f"kafka.{name}": value for name, value in options.items()}


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic for replays and deployments without a broker.

    A micro-batch reads whole files: `max_files_per_batch` if set, otherwise roughly `max_bytes_per_batch`.
    `subscribed_at` resolves "latest" as of that timestamp in a recorded topic.
    """

    folder: str
    starting_point: str = LATEST
    max_files_per_batch: int | None = None
    subscribed_at: datetime | None = None
    max_bytes_per_batch: int = READER_GRACE_PERIOD
    partitions: int = 16

    def __post_init__(self) -> None:
        _validate_starting_point(self.starting_point)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        return read_if_present(spark, MESSAGE_SCHEMA, self.folder)

    def subscribe(self, spark: SparkSession, checkpoint_path: str) -> DataFrame:
        """Return the message stream, excluding any backlog skipped on the job's first run."""
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)
        # Use a glob so that the path can also be a single file or a directory that does not exist yet.
        parent, separator, name = self.folder.rstrip("/").rpartition("/")
        messages = reader.parquet(f"{parent}{separator}{{{name}}}")
        backlog_offsets = self._skipped_backlog(spark, Folder(spark, checkpoint_path))
        if backlog_offsets is None:
            return messages
        return (
            messages.join(broadcast_if_small(backlog_offsets), "msg_partition", "left")
            .filter(
                col("backlog_end").isNull() | (col("msg_offset") > col("backlog_end"))
            )
            .select(*MESSAGE_SCHEMA.names)
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish `msg_key` and `msg_value`. Messages with the same key share a partition and stay in order.

        No shuffle is needed: each task writes to all partitions using its own offset range, so offsets have gaps.
        """
        max_offset = (
            self.read(messages.sparkSession).agg(F.max("msg_offset")).first()[0]
        )
        base_offset = 0 if max_offset is None else max_offset + 1
        partition_key = when(col("msg_key").isNull(), spark_partition_id()).otherwise(
            F.hash("msg_key")
        )
        partitioned = messages.withColumns(
            {
                "msg_partition": pmod(partition_key, lit(self.partitions)),
                "_turn": monotonically_increasing_id(),
            }
        )
        metadata = {
            "msg_offset": monotonically_increasing_id() + base_offset,
            "broker_ts": current_timestamp(),
        }
        self.append(
            partitioned.sortWithinPartitions("msg_partition", "_turn").withColumns(
                metadata
            )
        )

    def append(self, messages: DataFrame) -> None:
        """Append recorded messages, preserving their partitions, offsets and broker timestamps."""
        messages.select(*MESSAGE_SCHEMA.names).write.parquet(self.folder, mode="append")

    def _skipped_backlog(
        self, spark: SparkSession, checkpoint_dir: Folder
    ) -> DataFrame | None:
        """Return the last skipped offset per partition, persisted on the first run and never updated."""
        backlog_dir = checkpoint_dir.child("backlog")
        if not backlog_dir.is_committed():
            if (
                self.starting_point == EARLIEST
                or checkpoint_dir.child("metadata").exists()
            ):
                return None
            backlog = self.read(spark)
            if self.subscribed_at:
                backlog = backlog.filter(col("broker_ts") < self.subscribed_at)
            end_offsets = backlog.groupBy("msg_partition").agg(
                F.max("msg_offset").alias("backlog_end")
            )
            overwrite_parquet(end_offsets, backlog_dir.uri)
        return spark.read.schema("msg_partition int, backlog_end bigint").parquet(
            backlog_dir.uri
        )


Topic = KafkaTopic | FolderTopic


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.select(
        *[
            col(kafka_name).alias(column)
            for column, kafka_name in _KAFKA_COLUMN_NAMES.items()
        ]
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    return messages.select("msg_key", "msg_value").withColumnsRenamed(
        _KAFKA_COLUMN_NAMES
    )


def _validate_starting_point(value: str) -> None:
    if value not in (EARLIEST, LATEST):
        raise ValueError(
            f"starting_point must be {EARLIEST!r} or {LATEST!r}, not {value!r}"
        )
