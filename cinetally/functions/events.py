"""Shared helpers for event timestamps, event types and value validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, get, lit, when

from cinetally.functions.clock import HOUR, MINUTE, parse_time
from cinetally.schema import DURATION_RANGE, EVENT_TYPES, RATING_RANGE

# An event is late if it reaches the broker more than this long after its event time.
ON_TIME_TOLERANCE = 10 * MINUTE
# A view counts as finished if the movie is completed within this time.
COMPLETION_TIMEOUT = 4 * HOUR


def evaluate_once(expression: Column) -> Column:
    """Evaluate the expression once per row, however many downstream filters reference it.

    Catalyst inlines a projected expression into every predicate that it pushes down, which repeats
    expensive parsing. Wrapping it in a generator blocks that pushdown, while predicates on other
    columns still reach the scan.
    """
    return explode(array(expression))


def with_event_timestamp(events: DataFrame) -> DataFrame:
    """Add `event_ts` by parsing `event_time`. Unparseable values become null."""
    return events.withColumn("event_ts", evaluate_once(parse_time(col("event_time"))))


def filter_valid_timestamps(events: DataFrame) -> DataFrame:
    """Add `event_ts` and drop events whose timestamp cannot be parsed."""
    return with_event_timestamp(events).filter(has("event_ts"))


def has(column: str, *other_columns: str) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    condition = col(column).isNotNull()
    return condition & has(*other_columns) if other_columns else condition


def is_type(event_type: str) -> Column:
    return col("event_type") == event_type


def is_view() -> Column:
    return is_type("view")


def has_known_type() -> Column:
    return col("event_type").isin(*EVENT_TYPES)


def has_valid_duration() -> Column:
    return col("duration").between(*DURATION_RANGE)


def has_valid_rating() -> Column:
    return col("rating").between(*RATING_RANGE)


def event_type_index() -> Column:
    """Return the event type's index in `EVENT_TYPES`. It breaks timestamp ties and is cheap to shuffle."""
    cases = [when(is_type(name), index) for index, name in enumerate(EVENT_TYPES)]
    return coalesce(*cases)


def event_type_name(index: Column) -> Column:
    """Return the event type name for an index. This is the inverse of `event_type_index`."""
    return get(lit(list(EVENT_TYPES)), index)
