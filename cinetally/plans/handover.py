"""View counts per movie, split between the batch and live layers at a cutoff that advances as days complete."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructType, TimestampType

from cinetally.config import Settings
from cinetally.functions.clock import DAY, MINUTE, time_bucket_start
from cinetally.functions.events import is_view, filter_valid_timestamps
from cinetally.functions.selections import VIEWS
from cinetally.schema import EVENT_SCHEMA, struct_of
from cinetally.sources.files import READER_GRACE
from cinetally.streaming.runner import KeyedTable, StreamJob

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_COUNTS_SCHEMA = struct_of(
    period_start=TimestampType(), movie_id=IntegerType(), view_count=LongType()
)
_POSITION_SCHEMA = struct_of(msg_partition=IntegerType(), msg_offset=LongType())

BATCH_VIEWS = KeyedTable("batch_views", _COUNTS_SCHEMA, ("period_start", "movie_id"))
LIVE_VIEWS = KeyedTable(
    "live_views", _COUNTS_SCHEMA, ("period_start", "movie_id"), additive=True
)
DEFERRED_VIEWS = KeyedTable(
    "deferred_views",
    StructType([*_POSITION_SCHEMA, *EVENT_SCHEMA]),
    (*_POSITION_SCHEMA.names,),
)


class LayeredViews:
    """Daily view counts from the history before the cutoff, and per-minute counts from the topic from then on.

    Each handover writes one batch to the daily table with the cutoff day as its batch id, so the completed days and
    the new cutoff are committed atomically. Readers ignore live rows before the cutoff even if not yet deleted.
    """

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self._job = StreamJob(spark, settings, LIVE_VIEWS.name)
        self.batch, self.live, self.deferred = (
            table.log(spark, settings)
            for table in (BATCH_VIEWS, LIVE_VIEWS, DEFERRED_VIEWS)
        )

    def cutoff(self) -> datetime:
        cutoff_day = self.batch.last_batch()
        if cutoff_day is None:
            raise ValueError(
                f"{self.batch.folder.uri} has no cut-off yet; hand the history over first"
            )
        return _EPOCH + timedelta(days=cutoff_day)

    def hand_over(
        self, history: DataFrame, cutoff: datetime, grace: timedelta = READER_GRACE
    ) -> None:
        """Advance the cutoff to a UTC midnight, aggregate completed days from `history`, and delete their live rows.

        This is idempotent: a retry, even after an interruption, only does the remaining work. Superseded folders
        are deleted after the `grace` period so that in-flight reads can finish.
        """
        cutoff_day, time_of_day = divmod(cutoff - _EPOCH, timedelta(days=1))
        if time_of_day:
            raise ValueError(f"the cut-off {cutoff} would split a day")
        last_cutoff_day = self.batch.last_batch()
        if last_cutoff_day is None or last_cutoff_day < cutoff_day:
            batch_views = filter_valid_timestamps(history.filter(is_view())).filter(
                col("event_ts") < cutoff
            )
            if last_cutoff_day is not None:
                batch_views = batch_views.filter(col("event_ts") >= self.cutoff())
            self.batch.write(_counted(batch_views, DAY), cutoff_day)
        self.live.remove_where(col("period_start") < self.cutoff())
        self.live.retire(grace)

    def start(self) -> StreamingQuery:
        """Start a query that counts the topic's views from the cutoff on and defers earlier ones to the next batch run."""

        def route_batch(views: DataFrame, batch_id: int) -> None:
            is_live = col("event_ts") >= self.cutoff()
            self.deferred.write(
                self._job.in_few_files(views.filter(~is_live)), batch_id
            )
            self.live.write(_counted(views.filter(is_live), MINUTE), batch_id)

        views = filter_valid_timestamps(self._job.events(VIEWS)).select(
            *DEFERRED_VIEWS.schema.names, "event_ts"
        )
        return self._job.on_each_batch(views, route_batch)

    def read(self) -> DataFrame:
        """Return view counts by `layer` at a consistent cutoff: daily for batch and deferred, per minute for live."""
        live, cutoff = self.live.read(), self.cutoff()
        layers = {
            "batch": self.batch.read().filter(col("period_start") < cutoff),
            "live": live.filter(col("period_start") >= cutoff),
            "deferred": _counted(filter_valid_timestamps(self.deferred.read()), DAY),
        }
        batch, live, deferred = (
            df.select(lit(layer).alias("layer"), "*") for layer, df in layers.items()
        )
        return batch.union(live).union(deferred)


def _counted(views: DataFrame, bucket_size: int) -> DataFrame:
    grouped = views.groupBy(
        time_bucket_start("event_ts", bucket_size).alias("period_start"), "movie_id"
    )
    return grouped.agg(count("*").alias("view_count"))
