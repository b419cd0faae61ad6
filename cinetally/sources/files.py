"""Folder and Parquet utilities for Hadoop-compatible file systems."""

import time
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Retention period for superseded folders, so that in-flight queries can finish reading them.
READER_GRACE = timedelta(minutes=15)
# Approximate maximum bytes per micro-batch for file streams, regardless of the backlog.
READER_GRACE_PERIOD = 4 << 30

_made_in_this_run: set[str] = set()


class Folder:
    """A Hadoop path and its file system."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = uri
        self.path = spark._jvm.org.apache.hadoop.fs.Path(uri)
        self.file_system = self.path.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.uri}/{name}")

    def qualified_uri(self) -> str:
        return self.file_system.makeQualified(self.path).toString()

    def depth(self) -> int:
        """Return the number of components in the folder's absolute path."""
        return self.file_system.makeQualified(self.path).depth()

    def exists(self) -> bool:
        return self.file_system.exists(self.path)

    def create(self) -> None:
        self.file_system.mkdirs(self.path)

    def is_mounted(self) -> bool:
        """Return whether the folder is on a locally mounted file system, such as a local disk or an NFS share."""
        return self.file_system.getUri().getScheme() == "file"

    def is_committed(self) -> bool:
        """Return whether the folder has the `_SUCCESS` marker of a completed write."""
        return self.file_system.exists(self.path.suffix("/_SUCCESS"))

    def was_committed(self, at_least_ago: timedelta) -> bool:
        if not self.is_committed():
            return False
        commit_time_ms = self.file_system.getFileStatus(
            self.path.suffix("/_SUCCESS")
        ).getModificationTime()
        return (
            not at_least_ago
            or time.time() - commit_time_ms / 1000 >= at_least_ago.total_seconds()
        )

    def store(self, rows: DataFrame, *partition_by: str) -> None:
        """Overwrite the folder with `rows`, recording whether this process created it."""
        if not self.exists():
            _made_in_this_run.add(self.uri)
        overwrite_parquet(rows, self.uri, *partition_by)

    def draft(self, rows: DataFrame) -> None:
        """Write `rows` to a new folder with no `_SUCCESS` marker, so readers ignore it until `commit` is called."""
        if not self.exists():
            _made_in_this_run.add(self.uri)
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(self.uri)

    def commit(self) -> None:
        self.file_system.create(self.path.suffix("/_SUCCESS")).close()

    def discard_if_own(self) -> None:
        """Delete the folder if `store` or `draft` created it in this process. Otherwise, leave it to its owner."""
        if self.uri in _made_in_this_run:
            self.file_system.delete(self.path, True)
            _made_in_this_run.discard(self.uri)

    def names(self) -> list[str]:
        """Return the names of the folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self.file_system.listStatus(self.path)
        ]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame. `limit(0)` lets the optimizer detect that it is empty and prune the plan."""
    return spark.createDataFrame([], schema).limit(0)


def read_parquet(spark: SparkSession, schema: StructType, *folders: str) -> DataFrame:
    """Read zero or more Parquet folders, returning all columns, including partition columns, in schema order."""
    if not folders:
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(*folders).select(*schema.names)


def read_if_present(spark: SparkSession, schema: StructType, folder: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the folder does not exist."""
    return (
        read_parquet(spark, schema, folder)
        if Folder(spark, folder).exists()
        else empty_dataframe(spark, schema)
    )


def overwrite_parquet(rows: DataFrame, folder: str, *partition_by: str) -> None:
    """Overwrite the entire folder with `rows` and write a `_SUCCESS` marker, regardless of session defaults."""
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    rows.write.options(**options).parquet(folder, "overwrite", list(partition_by))
