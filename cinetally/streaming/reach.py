"""Time ranges affected by a micro-batch, used as a data-skipping predicate when scanning stored tables."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    log,
    percentile_approx,
    signum,
    timestamp_micros,
    unix_micros,
)

from cinetally.functions.clock import MINUTE


@dataclass(frozen=True)
class Reach:
    """Inclusive time ranges in epoch microseconds."""

    ranges: tuple[tuple[int, int], ...] = ()

    @classmethod
    def of(cls, df: DataFrame, time_column: str, margin_micros: int = 0) -> "Reach":
        """Compute ranges covering every `time_column` value, padded by `margin_micros`. Evaluates `df` eagerly.

        One outlier timestamp could widen a single range to decades, so rows are bucketed by their signed distance
        from the median in minutes, with one range per power of four. This yields at most about 30 ranges.
        """
        micros = unix_micros(time_column)
        minutes_from_median = (
            micros - lit(df.agg(percentile_approx(micros, 0.5, 100)).first()[0])
        ) / MINUTE
        log_bucket = signum(minutes_from_median) * floor(
            log(4.0, F.abs(minutes_from_median) + 1)
        )
        ranges = df.groupBy(log_bucket).agg(
            F.min(micros) - margin_micros, F.max(micros) + margin_micros
        )
        return cls(tuple((lower, upper) for _, lower, upper in ranges.collect()))

    def touches(self, start_column: str, end_column: str | None = None) -> Column:
        """Return a predicate for whether `start_column`, or the interval from it to `end_column`, overlaps a range."""
        ranges = (
            [timestamp_micros(lit(micros)) for micros in bounds]
            for bounds in self.ranges
        )
        overlaps = [
            (col(end_column or start_column) >= lower) & (col(start_column) <= upper)
            for lower, upper in ranges
        ]
        return reduce(or_, overlaps, lit(False))
