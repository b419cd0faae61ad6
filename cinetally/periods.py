"""Reporting periods and default dates for the dataset jobs."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, date_add, lit, timestamp_micros, unix_micros

from cinetally.functions.clock import DAY, HOUR, floor_div, micros_between


@dataclass(frozen=True)
class Period:
    """An inclusive range of whole UTC days. Day and hour indices are zero-based."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"the period ends on {self.last_day}, before it starts on {self.first_day}"
            )

    @property
    def days(self) -> int:
        return (self.last_day - self.first_day).days + 1

    @property
    def hours(self) -> int:
        return self.days * 24

    @property
    def start(self) -> datetime:
        return datetime.combine(self.first_day, time(), UTC)

    @property
    def end(self) -> datetime:
        """The exclusive end timestamp of the period."""
        return self.start + timedelta(days=self.days)

    def extended(self, days: int) -> "Period":
        """Return a copy with the end shifted by `days`, which may be negative."""
        return Period(self.first_day, self.last_day + timedelta(days=days))

    def contains(self, column: str) -> Column:
        return (col(column) >= self.start) & (col(column) < self.end)

    def day_of(self, column: str) -> Column:
        return floor_div(micros_between(lit(self.start), column), DAY).cast("int")

    def hour_of(self, column: str) -> Column:
        return floor_div(micros_between(lit(self.start), column), HOUR).cast("int")

    def date_of_day(self, column: str) -> Column:
        return date_add(lit(self.first_day), col(column).cast("int"))

    def start_of_hour(self, column: str) -> Column:
        return timestamp_micros(unix_micros(lit(self.start)) + col(column) * HOUR)


REPORT_PERIOD = Period(date(2025, 3, 3), date(2025, 3, 30))
# Models train on all but the last week, which is held out for evaluation.
TRAINING_PERIOD = REPORT_PERIOD.extended(-7)
# The batch layer serves data before this timestamp; the live layer serves data at or after it.
LAYER_CUTOFF = REPORT_PERIOD.end
LIVE_MIDDAY = LAYER_CUTOFF + timedelta(hours=12)
DASHBOARD_TIME = LAYER_CUTOFF + timedelta(hours=22)
