"""Shared infrastructure for streaming jobs: sources, checkpoints, triggers, sinks and shutdown."""

import logging
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructType

from cinetally.config import (
    TimeSemantics,
    Settings,
    StreamSettings,
    create_scratch_settings,
)
from cinetally.functions.codec import decode_messages
from cinetally.functions.selections import EventFilter
from cinetally.schema import struct_of
from cinetally.serving.update_log import UpdateLog, await_compactions
from cinetally.session import configured, task_count, with_default_conf
from cinetally.sources.dataset import recorded_topic
from cinetally.sources.files import Folder, overwrite_parquet, read_if_present
from cinetally.workspace import cached

logger = logging.getLogger(__name__)

_STREAM_DEFAULTS = {
    # Keep state on disk rather than on the heap, and checkpoint only each micro-batch's changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Write timestamps in a format that supports predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# A streaming query may disable adaptive query execution, but foreachBatch runs ordinary batch plans.
_MICRO_BATCH_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
# On a mounted file system, Hadoop already checksums every file, and Spark's default checkpoint file manager
# spawns several processes per rename.
_MOUNTED_FOLDER_DEFAULTS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class AppendedTable:
    """An append-only output table. Spark's file sink provides exactly-once writes."""

    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def read(self, spark: SparkSession, settings: Settings) -> DataFrame:
        return read_if_present(spark, self.schema, settings.table_folder(self.name))


class BatchedTable(AppendedTable):
    """An append-only table partitioned by batch ID, for rows that are rebalanced before writing."""

    def read(self, spark: SparkSession, settings: Settings) -> DataFrame:
        table_dir = Folder(spark, settings.table_folder(self.name))
        batch_ids = sorted(
            int(name.removeprefix("batch_id="))
            for name in table_dir.names()
            if name.startswith("batch_id=")
        )
        # Batches commit sequentially, so only the latest one can be uncommitted.
        if (
            batch_ids
            and not table_dir.child(f"batch_id={batch_ids[-1]}").is_committed()
        ):
            batch_ids.pop()
        df = read_if_present(
            spark,
            StructType([*self.schema, *struct_of(batch_id=LongType())]),
            table_dir.uri,
        )
        return df.filter(col("batch_id") <= max(batch_ids, default=-1)).drop("batch_id")


@dataclass(frozen=True)
class TablePartition:
    """An output stored as a partition of an append-only table, so that multiple outputs commit atomically."""

    table: AppendedTable
    condition: str
    schema: StructType

    def read(self, spark: SparkSession, settings: Settings) -> DataFrame:
        return (
            self.table.read(spark, settings)
            .filter(self.condition)
            .select(*self.schema.names)
        )


@dataclass(frozen=True)
class KeyedTable:
    """An output table whose rows are upserted and deleted by key, or summed by key if `additive` is set."""

    name: str
    schema: StructType
    keys: tuple[str, ...]
    additive: bool = False

    def log(self, spark: SparkSession, settings: Settings) -> UpdateLog:
        return UpdateLog(
            spark,
            settings.table_folder(self.name),
            self.schema,
            self.keys,
            self.additive,
        )

    def read(self, spark: SparkSession, settings: Settings) -> DataFrame:
        return self.log(spark, settings).read()


@dataclass(frozen=True)
class StreamJob:
    """A streaming query, checkpointed under its name so that it resumes after a restart."""

    spark: SparkSession
    settings: Settings
    name: str

    def messages(self) -> DataFrame:
        if self.settings.topic is None:
            raise ValueError(f"the job {self.name} needs a topic in its settings")
        return self.settings.topic.subscribe(
            self.spark, self.settings.progress_folder(self.name)
        )

    def events(self, *filters: EventFilter) -> DataFrame:
        """Return decoded events matching any of `filters`, or all events if none are given."""
        return decode_messages(self.messages(), *filters)

    def append_to(self, df: DataFrame, table: AppendedTable) -> StreamingQuery:
        writer = (
            df.select(*table.schema.names)
            .writeStream.format("parquet")
            .partitionBy(*table.partition_by)
        )
        return self._start(
            writer.option("path", self.settings.table_folder(table.name))
        )

    def append_balanced(self, df: DataFrame, table: BatchedTable) -> StreamingQuery:
        """Rebalance and append each batch, so a small partition gets one file, not one per task as in `append_to`."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_path = f"{self.settings.table_folder(table.name)}/batch_id={batch_id}"
            overwrite_parquet(
                batch_df.hint("rebalance", *table.partition_by),
                batch_path,
                *table.partition_by,
            )

        return self.on_each_batch(
            df.select(*table.schema.names), write_batch, reads_once=True
        )

    def upsert_into(self, df: DataFrame, table: KeyedTable) -> StreamingQuery:
        """Upsert the rows updated by each micro-batch of a streaming aggregation."""
        update_log = table.log(self.spark, self.settings)

        def upsert_batch(updates: DataFrame, batch_id: int) -> None:
            update_log.write(self.in_few_files(updates), batch_id)

        return self.on_each_batch(df, upsert_batch, reads_once=True)

    def in_few_files(self, updates: DataFrame) -> DataFrame:
        """Rebalance a long-running job's small micro-batches to avoid writing one file per state partition."""
        return updates if self.settings.stream.drain else updates.hint("rebalance")

    def on_each_batch(
        self,
        df: DataFrame,
        batch_fn: Callable[[DataFrame, int], None],
        reads_once: bool = False,
    ) -> StreamingQuery:
        """Call `batch_fn` on each micro-batch's new or updated rows. It must be idempotent, as batches can be retried.

        The batch is cached unless `reads_once` indicates that `batch_fn` scans it in full exactly once. Exceptions
        propagate and stop the query before the batch is committed.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with configured(batch_df.sparkSession, _MICRO_BATCH_CONF), (
                nullcontext() if reads_once else cached(batch_df)
            ):
                batch_fn(batch_df, batch_id)

        return self._start(
            df.writeStream.outputMode("update").foreachBatch(process_batch)
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        stream_settings = self.settings.stream
        checkpoint_dir = Folder(self.spark, self.settings.progress_folder(self.name))
        trigger = (
            {"availableNow": True}
            if stream_settings.drain
            else {"processingTime": f"{stream_settings.trigger_seconds} seconds"}
        )
        defaults = {
            **_STREAM_DEFAULTS,
            "spark.sql.shuffle.partitions": str(task_count(self.spark)),
        }
        if checkpoint_dir.is_mounted():
            defaults |= _MOUNTED_FOLDER_DEFAULTS
        with with_default_conf(self.spark, defaults):
            return (
                writer.queryName(f"{self.settings.namespace}_{self.name}")
                .option("checkpointLocation", checkpoint_dir.uri)
                .trigger(**trigger)
                .start()
            )


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. On any failure or interrupt, stop them all and re-raise."""
    last_logged_batch_ids: dict[StreamingQuery, int | None] = dict.fromkeys(queries)
    try:
        while last_logged_batch_ids:
            for query in list(last_logged_batch_ids):
                is_terminated = query.awaitTermination(1)
                last_logged_batch_ids[query] = _log_progress(
                    query, last_logged_batch_ids[query]
                )
                if is_terminated:
                    del last_logged_batch_ids[query]
    finally:
        for query in queries:
            query.stop()
        await_compactions()


def _log_progress(
    query: StreamingQuery, last_logged_batch_id: int | None
) -> int | None:
    """Log the query's latest micro-batch if it is new and non-empty. Return the last logged batch ID."""
    progress = query.lastProgress if logger.isEnabledFor(logging.INFO) else None
    if (
        progress is None
        or not progress.numInputRows
        or progress.batchId == last_logged_batch_id
    ):
        return last_logged_batch_id
    logger.info(
        "%s batch %d: %d rows in %d ms, %d updates too late",
        query.name,
        progress.batchId,
        progress.numInputRows,
        progress.batchDuration,
        sum(state.numRowsDroppedByWatermark for state in progress.stateOperators),
    )
    return progress.batchId


def replay_settings(
    spark: SparkSession,
    data_dir: str,
    time_semantics: TimeSemantics = TimeSemantics.ARRIVAL,
) -> Settings:
    """Create scratch settings that make streaming jobs replay a dataset's recorded topic to the end and stop."""
    return create_scratch_settings(
        spark,
        topic=recorded_topic(data_dir),
        stream=StreamSettings(drain=True, clock=time_semantics),
    )
