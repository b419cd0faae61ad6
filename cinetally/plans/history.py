"""Maintain the stored history and its statistics as duplicates, updates and late data arrive.

Each job is idempotent and writes only what has changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    max_by,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from cinetally.config import Settings, create_scratch_settings
from cinetally.functions.clock import utc_date
from cinetally.functions.codec import decode_lines
from cinetally.functions.events import has, is_view, filter_valid_timestamps
from cinetally.functions.selections import VIEWS
from cinetally.operators.joins import fits_broadcast, join_lookup, join_salted
from cinetally.operators.skew import HotKeys
from cinetally.registry import dataset_job
from cinetally.schema import EVENT_COLUMNS, EVENT_SCHEMA, LINE_SCHEMA, struct_of
from cinetally.serving.update_log import UpdateLog
from cinetally.serving.versions import replace_table
from cinetally.sources.dataset import read_history, read_lines
from cinetally.sources.files import Folder, overwrite_parquet, read_parquet
from cinetally.streaming.runner import StreamJob
from cinetally.workspace import materialize

_VALUE_COLUMNS = [name for name in EVENT_COLUMNS if name != "event_id"]
# Event ids share a common prefix, which makes them slow to sort, so group and join on their hash first.
_ID_COLUMNS = ["id_hash", "event_id"]


def write_master_dataset(events: DataFrame, settings: Settings) -> DataFrame:
    """Write one deduplicated row per event id, with its number of `copies` and of distinct `variants`.

    The most frequent variant is kept, with ties broken by the greatest value, so the result is independent
    of input order. Events without an id cannot be deduplicated and are written to a separate table.
    """
    overwrite_parquet(
        events.filter(~has("event_id")), settings.table_folder("unidentified_events")
    )
    keyed_events = _filter_and_hash_ids(events)
    deduplicated = HotKeys.of(keyed_events, ["event_id"]).split(
        keyed_events, ordinary=_deduplicate_by_id, hot=_deduplicate_by_id
    )
    return replace_table(deduplicated, settings.table_folder("master_events"))


def _deduplicate_by_id(events: DataFrame) -> DataFrame:
    return (
        events.groupBy(*_ID_COLUMNS, *_VALUE_COLUMNS)
        .count()
        .groupBy(*_ID_COLUMNS)
        .agg(
            F.max(struct("count", *_VALUE_COLUMNS)).alias("kept"),
            F.sum("count").alias("copies"),
            count("*").alias("variants"),
        )
        .select(
            "event_id",
            *[f"kept.{name}" for name in _VALUE_COLUMNS],
            "copies",
            "variants",
        )
    )


class EventHistory:
    """A merge-on-read event history, stored as a snapshot plus a log of later upserts.

    The data written by a merge scales with its input, not with the history. Merges and snapshots are
    versioned, and each becomes visible only once committed.
    """

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.spark = spark
        self.folder = settings.table_folder("event_history")
        self.snapshots = Folder(spark, f"{self.folder}/snapshots")
        schema = StructType([*EVENT_SCHEMA, *struct_of(outcome=StringType())])
        self.amendments = UpdateLog(
            spark, f"{self.folder}/amendments", schema, ["event_id"]
        )

    def create(self, events: DataFrame) -> None:
        """Write the initial snapshot. Raise `FileExistsError` if a snapshot already exists."""
        if self._last_snapshot() is not None:
            raise FileExistsError(f"{self.folder} already holds a history")
        overwrite_parquet(events.select(*EVENT_COLUMNS), self.snapshots.child("0").uri)

    def read(self) -> DataFrame:
        """Return all events, each with its `outcome` since the last snapshot: replaced, inserted or kept."""
        version = self._last_snapshot()
        paths = [] if version is None else [self.snapshots.child(str(version)).uri]
        snapshot = read_parquet(self.spark, EVENT_SCHEMA, *paths).withColumn(
            "outcome", lit("kept")
        )
        if self._last_merge() == (version or 0):
            return snapshot
        upserts = (
            self.amendments.read_versions()
            .filter(col("batch_id") > (version or 0))
            .select(*snapshot.columns)
        )
        snapshot = join_lookup(
            _with_id_hash(snapshot),
            _with_id_hash(upserts).select(*_ID_COLUMNS),
            _ID_COLUMNS,
            "left_anti",
        )
        return snapshot.drop("id_hash").unionByName(upserts)

    def merge(self, lines: DataFrame) -> None:
        """Upsert the latest landed line for each event id, replacing all existing rows with that id."""
        version = self._last_merge() + 1
        text_if_missing_id = when(~has("event_id"), col("line_text"))
        decoded = materialize(
            decode_lines(lines).withColumn("line_text", text_if_missing_id),
            "merged-lines",
        )
        rejected_lines = decoded.filter(~has("event_id")).select(*LINE_SCHEMA.names)
        overwrite_parquet(rejected_lines, f"{self.folder}/set_aside/merge={version}")

        latest_events = (
            _filter_and_hash_ids(decoded)
            .groupBy(*_ID_COLUMNS)
            .agg(
                max_by(
                    struct(*_VALUE_COLUMNS), struct("landed_at", "file_name", "line_no")
                ).alias("last")
            )
            .select(*_ID_COLUMNS, "last.*")
        )
        existing_ids = _find_existing_ids(self.read(), decoded).withColumn(
            "outcome", lit("replaced")
        )
        self.amendments.write(
            latest_events.join(existing_ids, _ID_COLUMNS, "left").fillna(
                {"outcome": "inserted"}
            ),
            version,
        )

    def take_snapshot(self) -> None:
        """Compact the history and its upserts into a new snapshot, so reads need no join until the next merge."""
        version = self._last_merge()
        if version != (self._last_snapshot() or 0):
            overwrite_parquet(
                self.read().drop("outcome"), self.snapshots.child(str(version)).uri
            )

    def set_aside(self) -> DataFrame:
        """Return the lines rejected during merges because they have no event id."""
        return read_parquet(
            self.spark, LINE_SCHEMA, f"{self.folder}/set_aside"
        ).distinct()

    def _last_merge(self) -> int:
        return self.amendments.last_batch() or 0

    def _last_snapshot(self) -> int | None:
        names = [name for name in self.snapshots.names() if name.isdigit()]
        return max(
            (int(name) for name in names if self.snapshots.child(name).is_committed()),
            default=None,
        )


class UserStatistics:
    """Per-user statistics updated incrementally from numbered event batches, without rereading earlier ones.

    The table stores sums and counts because they are additive, unlike the mean. Each batch writes its own
    partial aggregates without reading the table; they are summed on read and during compaction.
    """

    _SCHEMA = struct_of(
        user_id=IntegerType(),
        total_events=LongType(),
        movies_watched=LongType(),
        duration_sum=DecimalType(28, 0),
        duration_count=LongType(),
    )

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.log = UpdateLog(
            spark,
            settings.table_folder("user_totals"),
            self._SCHEMA,
            ["user_id"],
            additive=True,
        )

    def apply(self, events: DataFrame, batch_id: int) -> bool:
        """Apply a batch of events, or return False if it was already applied. The history is batch 0."""
        last_batch_id = self.log.last_batch()
        next_batch_id = 0 if last_batch_id is None else last_batch_id + 1
        if batch_id < next_batch_id:
            return False
        if batch_id > next_batch_id:
            raise ValueError(
                f"delivery {next_batch_id} must be applied before delivery {batch_id}"
            )
        deltas = events.select(
            "user_id",
            lit(1).alias("total_events"),
            has("movie_id").cast("int").alias("movies_watched"),
            col("duration").alias("duration_sum"),
            has("duration").cast("int").alias("duration_count"),
        )
        self.log.write(
            deltas.groupBy("user_id").agg(
                *[F.sum(name).alias(name) for name in deltas.columns[1:]]
            ),
            batch_id,
        )
        return True

    def read(self) -> DataFrame:
        avg_duration = try_divide(col("duration_sum").cast("double"), "duration_count")
        return self.log.read().select(
            "user_id",
            "total_events",
            "movies_watched",
            avg_duration.alias("avg_duration"),
        )


def start_user_statistics(
    spark: SparkSession, settings: Settings, history: DataFrame
) -> StreamingQuery:
    """Start a query that applies each micro-batch to `UserStatistics`. `history` is read only on the first start."""
    statistics = UserStatistics(spark, settings)
    statistics.apply(history, 0)

    def apply_batch(events: DataFrame, batch_id: int) -> None:
        statistics.apply(events, batch_id + 1)

    job = StreamJob(spark, settings, "user_totals")
    return job.on_each_batch(job.events(), apply_batch, reads_once=True)


class DailyViews:
    """View counts per day and movie, partitioned by date so that a backfill rewrites only the affected partitions.

    Late views that have already been processed are stored in a separate table. Each day's late count is recomputed
    rather than incremented, so uploads may overlap and backfills are idempotent.
    """

    _SCHEMA = struct_of(
        event_date=DateType(),
        movie_id=IntegerType(),
        view_count=LongType(),
        late_views=LongType(),
    )

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.spark = spark
        self.folder = settings.table_folder("daily_views")
        self.late_folder = settings.table_folder("late_views")

    def create(self, history: DataFrame) -> None:
        self._write(
            self._counted(history).withColumn("late_views", lit(0).cast("bigint")),
            "static",
        )
        overwrite_parquet(history.select(*EVENT_COLUMNS).limit(0), self.late_folder)

    def read(self) -> DataFrame:
        return read_parquet(self.spark, self._SCHEMA, self.folder)

    def backfill(self, history: DataFrame, lines: DataFrame) -> None:
        """Add the distinct views in `lines` whose ids are not in `history`. Nothing is written if none are new.

        Views are marked as processed only after their partitions are rewritten, so a crash in between loses no data.
        """
        uploads = materialize(
            _filter_and_hash_ids(decode_lines(lines, VIEWS)).select(
                *_ID_COLUMNS, *_VALUE_COLUMNS
            ),
            "uploads",
        )
        new_views = join_salted(
            uploads, _find_existing_ids(history, uploads), _ID_COLUMNS, "left_anti"
        )
        processed_views = read_parquet(self.spark, EVENT_SCHEMA, self.late_folder)
        new_views = materialize(
            new_views.select(*EVENT_COLUMNS).distinct().subtract(processed_views),
            "unseen-views",
        )
        if new_views.isEmpty():
            return

        late_counts = self._counted(processed_views.union(new_views))
        on_time_counts = self.read().withColumn(
            "view_count", col("view_count") - col("late_views")
        )
        partial_counts = on_time_counts.withColumn("late_views", lit(0)).union(
            late_counts.withColumn("late_views", col("view_count"))
        )
        affected_dates = self._counted(new_views).select("event_date").distinct()
        updated_counts = (
            join_lookup(partial_counts, affected_dates, ["event_date"], "left_semi")
            .groupBy("event_date", "movie_id")
            .agg(
                F.sum("view_count").alias("view_count"),
                F.sum("late_views").alias("late_views"),
            )
        )
        self._write(updated_counts, "dynamic")
        new_views.write.parquet(self.late_folder, mode="append")

    @staticmethod
    def _counted(events: DataFrame) -> DataFrame:
        views = filter_valid_timestamps(events.filter(is_view()))
        return views.groupBy(utc_date("event_ts").alias("event_date"), "movie_id").agg(
            count("*").alias("view_count")
        )

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = df.hint("rebalance", "event_date").write.option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.parquet(self.folder, mode="overwrite", partitionBy="event_date")


def _with_id_hash(events: DataFrame) -> DataFrame:
    return events.withColumn("id_hash", xxhash64("event_id"))


def _filter_and_hash_ids(events: DataFrame) -> DataFrame:
    return _with_id_hash(events.filter(has("event_id")))


def _find_existing_ids(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return distinct ids from `history`, including at least those also in the materialized `incoming` batch.

    If the batch is small, its id hashes are broadcast to filter the history before the shuffle.
    """
    history_ids = _filter_and_hash_ids(history).select(*_ID_COLUMNS)
    incoming_hashes = _filter_and_hash_ids(incoming).select("id_hash")
    if fits_broadcast(incoming_hashes):
        history_ids = history_ids.join(
            broadcast(incoming_hashes), "id_hash", "left_semi"
        )
    return history_ids.distinct()


@dataset_job
def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history by event id into a master dataset that shows which ids had conflicting values."""
    return write_master_dataset(
        read_history(spark, data_dir), create_scratch_settings(spark)
    )


@dataset_job
def upsert_event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history, upsert the input files into it by event id, and return it with each row's outcome."""
    history = EventHistory(spark, create_scratch_settings(spark))
    history.create(read_history(spark, data_dir))
    history.merge(read_lines(spark, data_dir))
    return history.read()


@dataset_job
def backfill_daily_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily views per movie from the history, then backfill late-arriving views from the input files."""
    history = read_history(spark, data_dir)
    daily_views = DailyViews(spark, create_scratch_settings(spark))
    daily_views.create(history)
    daily_views.backfill(history, read_lines(spark, data_dir))
    return daily_views.read()
