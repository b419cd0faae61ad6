"""A versioned table on plain Parquet that supports atomic full overwrites.

Each overwrite creates a new numbered folder, and readers use the latest committed version. A failed or
in-progress write therefore leaves the previous version visible.
"""

import re
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinetally.sources.files import READER_GRACE, Folder, read_parquet


class VersionedTable:
    """A versioned table stored in `folder`. Supports multiple readers and a single writer."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.schema = schema

    def current(self) -> Folder | None:
        return next(
            (version for _, version in self._newest_first() if version.is_committed()),
            None,
        )

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if nothing has been written yet."""
        current = self.current()
        return read_parquet(
            self.spark, self.schema, *([current.uri] if current else [])
        )

    def replace(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write `df` as the next version and return its rows, read back from storage."""
        next_number = max((number for number, _ in self._newest_first()), default=0) + 1
        version = self.folder.child(f"version_{next_number}")
        version.store(df, *partition_by)
        for old_version in self.superseded():
            old_version.discard_if_own()
        return read_parquet(self.spark, self.schema, version.uri)

    def retain(self, filter_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Keep only the rows returned by `filter_fn`. No new version is committed if no rows are removed.

        Row counts are observed while the next version is written, so the table is scanned only once.
        """
        df = self.read()
        input_obs = Observation()
        output_obs = Observation()
        count = F.count("*").alias("rows")
        next_number = max((number for number, _ in self._newest_first()), default=0) + 1
        version = self.folder.child(f"version_{next_number}")
        version.draft(
            filter_fn(df.observe(input_obs, count))
            .select(*self.schema.names)
            .observe(output_obs, count)
        )
        # Spark may prune an empty input from the plan, along with its observed count.
        is_unchanged = (
            output_obs.get == input_obs.get if output_obs.get["rows"] else df.isEmpty()
        )
        if is_unchanged:
            version.discard_if_own()
        else:
            version.commit()

    def superseded(self, grace: timedelta = READER_GRACE) -> list[Folder]:
        """Return the versions that were replaced at least `grace` ago."""
        versions = [version for _, version in self._newest_first()]
        past_grace_indices = (
            i
            for i, version in enumerate(versions)
            if version.was_committed(at_least_ago=grace)
        )
        return versions[next(past_grace_indices, len(versions)) + 1 :]

    def _newest_first(self) -> list[tuple[int, Folder]]:
        numbers = [
            int(match[1])
            for name in self.folder.names()
            if (match := re.fullmatch(r"version_(\d+)", name))
        ]
        return [
            (number, self.folder.child(f"version_{number}"))
            for number in sorted(numbers, reverse=True)
        ]


def replace_table(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Write `df` as the next version of the table in `folder` and return the stored table."""
    return VersionedTable(df.sparkSession, folder, df.schema).replace(df, *partition_by)
