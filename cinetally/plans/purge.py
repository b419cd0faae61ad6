"""Purge accounts, such as banned bots, from all retained event datasets and recompute the statistics."""

import logging
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from cinetally.config import Settings, create_scratch_settings
from cinetally.functions.clock import MINUTE, time_bucket_index
from cinetally.functions.codec import decode_json, decode_lines, decode_messages
from cinetally.functions.events import has, filter_valid_timestamps
from cinetally.operators.joins import join_lookup
from cinetally.plans.batch import rebuild_batch_tables
from cinetally.plans.engagement import BURST_MIN_EVENTS
from cinetally.registry import dataset_job
from cinetally.schema import EVENT_SCHEMA, LINE_SCHEMA, MESSAGE_SCHEMA
from cinetally.serving.store import ServingStore
from cinetally.serving.versions import VersionedTable
from cinetally.sources.dataset import read_history, read_lines, read_messages
from cinetally.workspace import materialize, temporary_scratch

logger = logging.getLogger(__name__)

SCHEMAS = {"history": EVENT_SCHEMA, "files": LINE_SCHEMA, "archive": MESSAGE_SCHEMA}


@dataclass(frozen=True)
class _PurgeList:
    """Distinct accounts to purge, with a precomputed row count to avoid recounting for each join."""

    accounts: DataFrame
    count: int


@dataclass(frozen=True)
class RetainedDatasets:
    """A deployment's long-term datasets: the decoded `history`, landed `files` and topic `archive`."""

    spark: SparkSession
    settings: Settings

    def store(self, name: str) -> VersionedTable:
        return VersionedTable(
            self.spark, self.settings.folder("records", name), SCHEMAS[name]
        )

    def purge(self, accounts: DataFrame) -> list[str]:
        """Delete the rows for each `user_id` in `accounts` and rebuild the batch tables from the remaining files.

        Each store is written to a new version and then swapped in, so an interrupted purge loses no data and is safe
        to retry. Stores with no matching rows keep their version. Old versions written by this process are deleted.
        Other old versions may still contain purged rows; their URIs are logged and returned for their owner to delete.
        """
        with temporary_scratch(self.spark):
            user_ids = materialize(
                accounts.select("user_id").distinct(), "listed-accounts"
            )
            purge_list = _PurgeList(user_ids, user_ids.count())
            for name in SCHEMAS:
                store = self.store(name)
                store.retain(
                    lambda rows, name=name: _unlisted(
                        _decode_if_archive(name, rows), purge_list
                    )
                )
                for version in store.superseded(grace=timedelta(0)):
                    version.discard_if_own()
            rebuild_batch_tables(
                decode_lines(self.store("files").read()),
                ServingStore(self.spark, self.settings),
            )
        stale_uris = [
            version.uri
            for name in SCHEMAS
            for version in self.store(name).superseded(grace=timedelta(0))
        ]
        for uri in stale_uris:
            logger.warning(
                "%s is from an earlier run and may hold purged rows; delete it", uri
            )
        return stale_uris


def find_flooding_accounts(events: DataFrame) -> DataFrame:
    """Return users with at least 20 events, including duplicates, in a one-minute tumbling window."""
    minute_counts = (
        filter_valid_timestamps(events.filter(has("user_id")))
        .groupBy("user_id", time_bucket_index("event_ts", MINUTE))
        .count()
    )
    return (
        minute_counts.filter(col("count") >= BURST_MIN_EVENTS)
        .select("user_id")
        .distinct()
    )


def _decode_if_archive(name: str, rows: DataFrame) -> DataFrame:
    if name == "files":
        return decode_json(rows, col("line_text"))
    return decode_messages(rows) if name == "archive" else rows


def _unlisted(rows: DataFrame, purge_list: _PurgeList) -> DataFrame:
    """Drop rows whose `user_id` is in the purge list or whose message key is exactly such an ID as a string."""
    rows = join_lookup(
        rows, purge_list.accounts, ["user_id"], "left_anti", purge_list.count
    )
    if "msg_key" not in rows.columns:
        return rows
    key = col("msg_key").cast("string")
    key_id = when(key.try_cast("int").cast("string") == key, key.try_cast("int"))
    return join_lookup(
        rows.withColumn("user_id", key_id),
        purge_list.accounts,
        ["user_id"],
        "left_anti",
        purge_list.count,
    )


@dataset_job
def purge_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all three datasets, purge flooding accounts, and count retained and removed rows per store and movie."""
    datasets = RetainedDatasets(spark, create_scratch_settings(spark))
    labeled_dfs = []
    source_dfs = dict(
        zip(
            SCHEMAS,
            (
                read(spark, data_dir)
                for read in (read_history, read_lines, read_messages)
            ),
        )
    )
    for name, rows in source_dfs.items():
        datasets.store(name).replace(rows)
    datasets.purge(find_flooding_accounts(source_dfs["history"]))
    for name, source_df in source_dfs.items():
        for rows, is_after in ((source_df, False), (datasets.store(name).read(), True)):
            labeled_dfs.append(
                _decode_if_archive(name, rows).select(
                    lit(name), "movie_id", lit(is_after)
                )
            )
    count_after = count_if("is_after")
    count_before = count_if(~col("is_after"))
    combined = reduce(DataFrame.union, labeled_dfs).toDF(
        "store", "movie_id", "is_after"
    )
    return combined.groupBy("store", "movie_id").agg(
        count_after.alias("kept_rows"),
        (count_before - count_after).alias("removed_rows"),
    )
