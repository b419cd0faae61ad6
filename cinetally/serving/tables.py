"""Grouping keys and measures for the eight serving tables.

Schemas, the batch job, the streaming job and the catalog entries all derive from these definitions.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from cinetally.functions.selections import RATED, VIEWS, EventFilter
from cinetally.schema import struct_of


@dataclass(frozen=True)
class Measure:
    """An aggregate expression and its input columns. Each table that uses it chooses the output column name."""

    name: str
    sql: str
    data_type: DataType
    inputs: tuple[str, ...] = ()


EVENT_COUNT = Measure("events", "count(*)", LongType())
MOVIE_EVENT_COUNT = Measure(
    "events_on_a_movie", "count(movie_id)", LongType(), ("movie_id",)
)
MEAN_DURATION = Measure("mean_duration", "avg(duration)", DoubleType(), ("duration",))
MEAN_RATING = Measure("mean_rating", "avg(rating)", DoubleType(), ("rating",))


@dataclass(frozen=True)
class ServingTable:
    """A table of `measures` over all events or a `selection`, grouped by `key` and an optional tumbling window.

    Null keys form their own group, so the totals add up to the number of events.
    """

    name: str
    key: str
    measures: Mapping[str, Measure]
    selection: EventFilter | None = None
    window_minutes: int | None = None
    key_type: DataType = IntegerType()

    @property
    def condition(self) -> str:
        return self.selection.condition if self.selection else "true"

    @property
    def window_columns(self) -> list[str]:
        return ["window_start", "window_end"] if self.window_minutes else []

    @property
    def row_key(self) -> list[str]:
        """The columns that uniquely identify a row, in storage sort order."""
        return [*self.window_columns[:1], self.key]

    @property
    def count_column(self) -> str:
        """The name of the column that holds each group's event count."""
        return next(
            column
            for column, measure in self.measures.items()
            if measure is EVENT_COUNT
        )

    def merged_measures(self) -> list[Column]:
        """Return the expressions that merge a window's partial aggregates.

        Ratings are integers, so rounding `mean * count` recovers their exact sum.
        """
        count = col(self.count_column)
        return [
            (
                F.sum(rint(col(name) * count)) / F.sum(count)
                if measure is MEAN_RATING
                else F.sum(name)
            ).alias(name)
            for name, measure in self.measures.items()
        ]

    @property
    def schema(self) -> StructType:
        return struct_of(
            **{column: TimestampType() for column in self.window_columns},
            **{self.key: self.key_type},
            **{column: measure.data_type for column, measure in self.measures.items()},
        )


_RATING_MEASURES = {"avg_rating": MEAN_RATING, "rating_count": EVENT_COUNT}

USER_STATS = ServingTable(
    "batch_user_stats",
    "user_id",
    {
        "total_events": EVENT_COUNT,
        "movies_watched": MOVIE_EVENT_COUNT,
        "avg_duration": MEAN_DURATION,
    },
)
POPULAR_MOVIES = ServingTable(
    "batch_popular_movies", "movie_id", {"view_count": EVENT_COUNT}, VIEWS
)
RATINGS_STATS = ServingTable("batch_ratings_stats", "movie_id", _RATING_MEASURES, RATED)
HOURLY_STATS = ServingTable("batch_hourly_stats", "hour", {"event_count": EVENT_COUNT})

MOVIE_VIEWS = ServingTable(
    "stream_movie_views",
    "movie_id",
    {"view_count": EVENT_COUNT},
    VIEWS,
    window_minutes=1,
)
USER_ACTIVITY = ServingTable(
    "stream_user_activity", "user_id", {"activity_count": EVENT_COUNT}, window_minutes=1
)
EVENT_DISTRIBUTION = ServingTable(
    "stream_event_distribution",
    "event_type",
    {"event_count": EVENT_COUNT},
    window_minutes=1,
    key_type=StringType(),
)
LIVE_RATINGS = ServingTable(
    "stream_ratings", "movie_id", _RATING_MEASURES, RATED, window_minutes=5
)

BATCH_TABLES = (USER_STATS, POPULAR_MOVIES, RATINGS_STATS, HOURLY_STATS)
STREAM_TABLES = (MOVIE_VIEWS, USER_ACTIVITY, EVENT_DISTRIBUTION, LIVE_RATINGS)
TABLES = {table.name: table for table in BATCH_TABLES + STREAM_TABLES}
