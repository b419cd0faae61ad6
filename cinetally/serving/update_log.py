"""A merge-on-read table on plain Parquet that supports upserts from streaming jobs.

Each batch writes only its changed rows to its own folder, and readers take the row from the latest
batch for each key. Rewriting a batch overwrites only that folder, so replays after a crash are
idempotent. A folder becomes visible once its write is committed, so readers never see a partial
batch or compaction.
"""

import logging
import re
from collections.abc import Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, xxhash64
from pyspark.sql.types import BooleanType, LongType, StructType

from cinetally.operators.joins import join_lookup
from cinetally.schema import struct_of
from cinetally.sources.files import READER_GRACE, Folder, read_parquet

logger = logging.getLogger(__name__)

# Tiered compaction merges this many folders of the same tier into one, so the number of folders read
# and the number of rewrites per row both grow logarithmically with the number of batches.
FOLDERS_PER_COMPACTION = 16

_PART_NAME_PATTERN = re.compile(r"(updates|compacted)_(-?\d+)_(-?\d+)(?:_(\d+))?")
_METADATA_SCHEMA = struct_of(
    batch_id=LongType(), versions=LongType(), deleted=BooleanType()
)
# Compactions run serially on a background thread so that they do not block micro-batches.
_compaction_executor = ThreadPoolExecutor(1, "cinetally-compaction")


@dataclass(frozen=True)
class _Part:
    """A folder holding batches `first` through `last`. `compacted` is its compaction revision (0 if uncompacted)."""

    first: int
    last: int
    compacted: int = 0

    @property
    def name(self) -> str:
        revision_suffix = f"_{self.compacted}" if self.compacted > 1 else ""
        return f"{'compacted' if self.compacted else 'updates'}_{self.first}_{self.last}{revision_suffix}"

    def replaces(self, other: "_Part") -> bool:
        covers = self.first <= other.first and other.last <= self.last
        return covers and (self.last - self.first, self.compacted) > (
            other.last - other.first,
            other.compacted,
        )


def await_compactions() -> None:
    """Block until all compactions submitted so far have finished."""
    _compaction_executor.submit(lambda: None).result()


def _log_compaction_failure(future: Future) -> None:
    """Log a failed compaction. No data is lost, and the next higher-tier compaction picks up its folders."""
    if error := future.exception():
        logger.error("a compaction failed", exc_info=error)


def _have_unique_keys(parts: list[_Part]) -> bool:
    return len(parts) <= 1 and all(
        part.compacted or part.first == part.last for part in parts
    )


class UpdateLog:
    """A keyed table stored in `folder`, with files sorted by `keys`. Supports multiple readers and a single writer.

    In an `additive` table, a batch's values are added to a key's existing values instead of replacing them, so the
    writer does not need to read the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        additive: bool = False,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.schema = schema
        self.keys = list(keys)
        self.stored_schema = StructType([*schema, *_METADATA_SCHEMA])
        self.additive = additive

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.read_versions().select(*self.schema.names)

    def read_versions(self) -> DataFrame:
        """Return the current rows with their `batch_id` and version count (`versions`)."""
        parts = self._parts()
        return (
            self._latest(self._scan(parts), parts)
            .filter(~col("deleted"))
            .drop("deleted")
        )

    def read_touched(
        self,
        keys_df: DataFrame,
        before: int,
        within: Column | None = None,
        distinct_rows: int | None = None,
    ) -> DataFrame:
        """Return the rows matching `keys_df`, as of the start of batch `before`.

        `keys_df` contains a subset of the key columns. Unmatched rows are filtered out before the shuffle;
        matching is by hash, so rare false positives are possible. The `within` predicate is pushed down to
        the scan; if it matches a row, it must also match all later versions of that row.

        If `keys_df` has no duplicates, pass its row count as `distinct_rows` to skip the deduplication shuffles.
        """
        parts = self._parts(before)
        rows = self._scan(parts)
        if parts:
            key_hash = xxhash64(*keys_df.columns).alias("_touched")
            rows = rows if within is None else rows.filter(within)
            hashes_df = keys_df.select(key_hash)
            hashes_df = hashes_df.distinct() if distinct_rows is None else hashes_df
            rows = join_lookup(
                rows.select("*", key_hash),
                hashes_df,
                ["_touched"],
                "left_semi",
                distinct_rows,
            )
        return (
            self._latest(rows, parts).filter(~col("deleted")).select(*self.schema.names)
        )

    def current_names(self) -> list[str]:
        """Return the names of the folders in the current snapshot."""
        return [part.name for part in self._parts()]

    def has_batches(self, before: int) -> bool:
        return bool(self._parts(before))

    def last_batch(self) -> int | None:
        newest_first = sorted(self._listed(), key=lambda part: -part.last)
        return next(
            (part.last for part in newest_first if self._is_finished(part)), None
        )

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Upsert `rows`, at most one per key, and delete the keys where `deleted` is true.

        Only the latest batch may be rewritten. Returns the upserted rows, read back from storage.
        """
        last_id = self.last_batch()
        if last_id is not None and batch_id < last_id:
            raise ValueError(
                f"{self.folder.uri} is at batch {last_id}, past {batch_id}; was its job's progress lost?"
            )
        part = _Part(batch_id, batch_id)
        self._store_updates(rows.withColumn("batch_id", lit(batch_id)), part)
        if batch_id > 0 and batch_id % FOLDERS_PER_COMPACTION == 0:
            _compaction_executor.submit(
                self._compact_finished, batch_id
            ).add_done_callback(_log_compaction_failure)
        return self._scan([part]).filter(~col("deleted")).select(*self.schema.names)

    def load(self, changelog_df: DataFrame) -> None:
        """Initialize the table from a multi-batch changelog, as written by an append-only sink.

        Each row must include its `batch_id`.
        """
        first_id, last_id = changelog_df.agg(
            F.min("batch_id"), F.max("batch_id")
        ).first()
        if first_id is not None:
            self._store_updates(changelog_df, _Part(first_id, last_id))

    def compact(self) -> None:
        """Compact the table to one row per key. Subsequent reads use the compacted folder."""
        _compaction_executor.submit(
            lambda: self._compact(self._parts(), has_older=False)
        ).result()

    def remove_where(self, condition: Column) -> None:
        """Compact the table, dropping rows whose keys match `condition`. Nothing is written if no rows match."""
        if not self._scan(self._parts()).filter(condition).isEmpty():
            _compaction_executor.submit(
                lambda: self._rewrite(self._parts(), ~col("deleted") & ~condition)
            ).result()

    def superseded(self, grace: timedelta = READER_GRACE) -> list[Folder]:
        """Return the folders that were replaced by a compaction at least `grace` ago."""
        parts = self._listed()
        past_grace = [
            part
            for part in parts
            if part.compacted and self.folder.child(part.name).was_committed(grace)
        ]
        return [
            self.folder.child(part.name)
            for part in parts
            if any(newer.replaces(part) for newer in past_grace)
        ]

    def retire(self, grace: timedelta = READER_GRACE) -> None:
        """Delete the superseded folders that this process created."""
        for folder in self.superseded(grace):
            folder.discard_if_own()

    def _parts(self, before: int | None = None) -> list[_Part]:
        """Return the minimal set of committed parts that covers all batches, oldest first."""
        selected: list[_Part] = []
        for part in sorted(
            self._listed(), key=lambda part: (part.first, -part.last, -part.compacted)
        ):
            is_candidate = (before is None or part.last < before) and (
                not selected or part.last > selected[-1].last
            )
            if is_candidate and self._is_finished(part):
                selected.append(part)
        return selected

    def _listed(self) -> list[_Part]:
        matches = filter(None, map(_PART_NAME_PATTERN.fullmatch, self.folder.names()))
        return [
            _Part(
                int(match[2]), int(match[3]), int(match[4] or match[1] == "compacted")
            )
            for match in matches
        ]

    def _is_finished(self, part: _Part) -> bool:
        return self.folder.child(part.name).is_committed()

    def _scan(self, parts: list[_Part]) -> DataFrame:
        return read_parquet(
            self.spark,
            self.stored_schema,
            *[f"{self.folder.uri}/{part.name}" for part in parts],
        )

    def _latest(self, rows: DataFrame, parts: list[_Part]) -> DataFrame:
        """Merge `rows`, which were read from `parts`, into the latest version of each key."""
        if _have_unique_keys(parts):
            return rows
        sum_cols = ["versions", *(self.schema.names if self.additive else [])]
        value_cols = [
            name for name in self.stored_schema.names if name not in self.keys
        ]
        aggs = [
            (F.sum(name) if name in sum_cols else max_by(name, "batch_id")).alias(name)
            for name in value_cols
        ]
        return rows.groupBy(*self.keys).agg(*aggs)

    def _store_updates(self, rows: DataFrame, part: _Part) -> None:
        is_deleted = col("deleted") if "deleted" in rows.columns else lit(False)
        self._store(rows.withColumns({"versions": lit(1), "deleted": is_deleted}), part)

    def _store(self, rows: DataFrame, part: _Part) -> None:
        self.folder.child(part.name).store(
            rows.to(self.stored_schema).sortWithinPartitions(*self.keys)
        )

    def _compact(self, parts: list[_Part], has_older: bool) -> None:
        """Compact `parts`, keeping tombstones only if older folders may still contain the deleted rows."""
        if not _have_unique_keys(parts):
            self._rewrite(parts, lit(has_older) | ~col("deleted"))

    def _rewrite(self, parts: list[_Part], keep: Column) -> None:
        """Merge `parts` into one folder filtered by `keep`, range-partitioned so that key lookups open few files."""
        rows = self._latest(
            self._scan(parts).repartitionByRange(*self.keys), parts
        ).filter(keep)
        revision = parts[0].compacted + 1 if len(parts) == 1 else 1
        self._store(rows, _Part(parts[0].first, parts[-1].last, revision))

    def _compact_finished(self, batch_id: int) -> None:
        """Compact the 16, 256, ... batches before `batch_id`, which can no longer be replayed."""
        num_batches = 1
        while batch_id % (num_batches * FOLDERS_PER_COMPACTION) == 0:
            num_batches *= FOLDERS_PER_COMPACTION
        self.retire()
        parts = self._parts(before=batch_id)
        recent_parts = [part for part in parts if part.first >= batch_id - num_batches]
        self._compact(recent_parts, has_older=recent_parts != parts)
