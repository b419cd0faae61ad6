"""Skew-tolerant operators over each key's ordered rows.

A window partitioned by user puts all events of a hot user in one task. These operators split a hot
key's rows into time buckets (`stretch`), such as minutes, process each bucket, and then merge the results
using a few rows per bucket. The largest group is one bucket of one key, or one key's list of buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    desc_nulls_first,
    inline,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    unix_micros,
    when,
)

from cinetally.functions.clock import MINUTE, floor_div
from cinetally.operators.skew import HotKeys

# Bucket width in microseconds for hot minutes, which caps a bucket's distinct timestamps regardless of volume.
_TARGET_BUCKET_ROWS = 50_000


def adaptive_time_bucket(
    df: DataFrame, keys: Sequence[str], ts_micros: Column
) -> Column:
    """Return the start of the time bucket containing `ts_micros`. Eagerly counts `df`.

    Buckets are one minute wide, or much narrower where a single (key, minute) is itself hot.
    """
    hot_minutes = HotKeys.of(df, [*keys, floor_div(ts_micros, MINUTE)])
    return ts_micros - pmod(
        ts_micros, when(hot_minutes.is_hot(), _TARGET_BUCKET_ROWS).otherwise(MINUTE)
    )


def with_leads(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    stretch: Column,
    steps: int = 1,
    keep: Column | None = None,
) -> DataFrame:
    """Add lead columns `next_1` to `next_<steps>`: structs of the `order` columns of the key's following rows.

    `order` must be unique within a key, and the time bucket `stretch` must be non-decreasing in that order.
    If `keep` is given, only matching rows are returned, and most others are dropped before the second shuffle.
    """
    keep = lit(True) if keep is None else keep
    bucket_window = Window.partitionBy(*keys, "_stretch").orderBy(*order)
    bucket_leads = df.withColumn("_stretch", stretch).withColumns(
        {
            **_lead_columns(order, steps, bucket_window),
            "_number": row_number().over(bucket_window),
        }
    )

    # Interior rows already have all their leads and stay partitioned by bucket. The boundary rows of all
    # of a key's buckets share the window partition where `_interior_of` is null.
    is_interior = (col("_number") > steps) & col(f"next_{steps}").isNotNull()
    boundary_window = Window.partitionBy(*keys, "_interior_of").orderBy(*order)
    return (
        bucket_leads.filter(~is_interior | keep)
        .withColumn("_interior_of", when(is_interior, col("_stretch")))
        .withColumns(
            {
                name: coalesce(name, lead)
                for name, lead in _lead_columns(order, steps, boundary_window).items()
            }
        )
        .filter(keep)
        .drop("_stretch", "_number", "_interior_of")
    )


def deduplicate_with_leads(
    events: DataFrame, hot_keys: HotKeys, tie_breaker: str, steps: int = 1
) -> DataFrame:
    """Deduplicate events and add lead columns as in `with_leads`, ordered by `event_ts`."""
    keys = hot_keys.keys
    order = ["event_ts", tie_breaker]

    def add_leads_by_key(df: DataFrame) -> DataFrame:
        return df.distinct().withColumns(
            _lead_columns(order, steps, Window.partitionBy(*keys).orderBy(*order))
        )

    def add_leads_by_bucket(df: DataFrame) -> DataFrame:
        return with_leads(
            df.distinct(),
            keys,
            order,
            adaptive_time_bucket(df, keys, unix_micros("event_ts")),
            steps,
        )

    return hot_keys.split(events, ordinary=add_leads_by_key, hot=add_leads_by_bucket)


def _lead_columns(
    order: Sequence[str], steps: int, window: WindowSpec
) -> dict[str, Column]:
    return {
        f"next_{offset}": F.lead(struct(*order), offset).over(window)
        for offset in range(1, steps + 1)
    }


def with_next_match(
    df: DataFrame, keys: Sequence[str], time_col: str, match_col: str, stretch: Column
) -> DataFrame:
    """Add `next_match`, the key's first matching time at or after `time_col` (a forward as-of self-join)."""
    bucketed = df.withColumns(
        {"_stretch": stretch, "_match": when(col(match_col), col(time_col))}
    )
    later_buckets = (
        Window.partitionBy(*keys)
        .orderBy(desc("_stretch"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Add one sentinel row per bucket, with a null time, holding the first match in any later bucket.
    sentinels = (
        bucketed.groupBy(*keys, "_stretch")
        .agg(F.min("_match").alias("_match"))
        .withColumn("_match", F.min("_match").over(later_buckets))
        .filter(col("_match").isNotNull())
    )
    reverse_window = Window.partitionBy(*keys, "_stretch").orderBy(
        desc_nulls_first(time_col)
    )
    return (
        bucketed.unionByName(sentinels, allowMissingColumns=True)
        .select(*df.columns, F.min("_match").over(reverse_window).alias("next_match"))
        .filter(col(time_col).isNotNull())
    )


def peak_overlap(
    df: DataFrame, hot_keys: HotKeys, start: Column, end: Column, latest: bool = False
) -> DataFrame:
    """Return each key's number of `intervals`, maximum concurrency (`peak`) and time of the peak (`peak_at`).

    Each distinct row is a half-open interval [`start`, `end`) in microseconds. `peak_at` is the earliest
    interval start at which the peak is reached, or the last one if `latest` is set.
    """
    keys = hot_keys.keys
    start_point = struct(
        start.alias("instant"), lit(1).alias("change"), lit(1).alias("intervals")
    )
    end_point = struct(
        end.alias("instant"), lit(-1).alias("change"), lit(0).alias("intervals")
    )

    def explode_endpoints(intervals: DataFrame) -> DataFrame:
        return intervals.select(*keys, inline(array(start_point, end_point)))

    def sweep_by_key(intervals: DataFrame) -> DataFrame:
        return _aggregate_sweep_steps(
            explode_endpoints(intervals.distinct()), keys, "change", latest
        )

    def sweep_by_bucket(intervals: DataFrame) -> DataFrame:
        deltas = (
            explode_endpoints(intervals.distinct())
            .groupBy(*keys, "instant")
            .agg(F.sum("change").alias("change"), F.sum("intervals").alias("intervals"))
            .withColumn(
                "stretch",
                adaptive_time_bucket(
                    explode_endpoints(intervals), keys, col("instant")
                ),
            )
        )
        bucket_peaks = _aggregate_sweep_steps(
            deltas, [*keys, "stretch"], "change", latest
        )
        return _aggregate_sweep_steps(bucket_peaks, keys, "peak", latest)

    peaks = hot_keys.split(df, ordinary=sweep_by_key, hot=sweep_by_bucket)
    return peaks.select(*keys, "intervals", "peak", col("instant").alias("peak_at"))


def _aggregate_sweep_steps(
    steps: DataFrame, group_keys: Sequence[str], peak_delta_col: str, latest: bool
) -> DataFrame:
    """Aggregate each group's sweep-line steps into one step, with the `peak` running count and its `instant`.

    A step's net effect on the count is `change`; its largest increase, `peak_delta_col`, occurs at its `instant`.
    At equal timestamps, decrements are applied first.
    """
    running_window = (
        Window.partitionBy(*group_keys)
        .orderBy("instant", "change")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    concurrency = (
        F.sum("change").over(running_window) - col("change") + col(peak_delta_col)
    )
    sort_key = struct("height", col("instant") if latest else -col("instant"))
    return (
        steps.withColumn("height", concurrency)
        .groupBy(*group_keys)
        .agg(
            F.sum("change").alias("change"),
            F.sum("intervals").alias("intervals"),
            F.max("height").alias("peak"),
            max_by("instant", sort_key).alias("instant"),
        )
    )
