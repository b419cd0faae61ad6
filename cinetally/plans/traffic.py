"""Service load metrics over time, for capacity planning."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    getbit,
    lag,
    lit,
    posexplode,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from cinetally.functions.clock import SECOND, utc_hour, utc_weekday
from cinetally.functions.events import (
    has,
    has_known_type,
    has_valid_duration,
    filter_valid_timestamps,
    event_type_index,
)
from cinetally.operators.sequences import peak_overlap
from cinetally.operators.skew import HotKeys
from cinetally.periods import REPORT_PERIOD, Period
from cinetally.registry import dataset_job
from cinetally.schema import EVENT_COLUMNS, EVENT_TYPES
from cinetally.sources.dataset import read_history

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY

_CUBE_TYPES = [*EVENT_TYPES, "other"]


def hourly_traffic_trend(events: DataFrame, period: Period) -> DataFrame:
    """Return zero-filled hourly counts per known event type, with a 24-hour moving average and one-week lag."""
    period_events = (
        filter_valid_timestamps(events.filter(has_known_type()))
        .filter(period.contains("event_ts"))
        .select(
            "event_type",
            period.hour_of("event_ts").alias("hour"),
            lit(1).alias("events"),
        )
    )
    hour_spine = events.sparkSession.range(period.hours, numPartitions=1).select(
        explode(lit(list(EVENT_TYPES))).alias("event_type"),
        col("id").alias("hour"),
        lit(0).alias("events"),
    )
    type_window = Window.partitionBy("event_type").orderBy("hour")
    moving_average = avg("event_count").over(
        type_window.rowsBetween(1 - HOURS_PER_DAY, 0)
    )
    return (
        period_events.unionByName(hour_spine)
        .groupBy("event_type", "hour")
        .agg(F.sum("events").alias("event_count"))
        .select(
            "event_type",
            period.start_of_hour("hour").alias("hour_start"),
            "event_count",
            when(col("hour") >= HOURS_PER_DAY - 1, moving_average).alias(
                "moving_average"
            ),
            lag("event_count", HOURS_PER_WEEK).over(type_window).alias("week_before"),
        )
    )


def weekly_cube(events: DataFrame) -> DataFrame:
    """Build a cube of event count, exact distinct users and mean duration by weekday, hour and event type.

    A native cube with a distinct count would shuffle each user once per cell they appear in. Here each user
    is shuffled at most eight times and is only exploded into cells just before the final aggregation.
    """

    def sum_over_cells(name: str) -> Column:
        return F.sum(when(col("is_cell"), col(name)))

    return (
        _explode_cube_cells(_cube_summaries(events))
        .groupBy("day_of_week", "hour", "step")
        .agg(
            get(lit(_CUBE_TYPES), "step").alias("event_type"),
            sum_over_cells("events").alias("event_count"),
            count("user_id").alias("user_count"),
            try_divide(
                sum_over_cells("duration_sum"), sum_over_cells("durations")
            ).alias("avg_duration"),
        )
        .drop("step")
    )


def _cube_summaries(events: DataFrame) -> DataFrame:
    """Pre-aggregate events per finest-grain cell (`is_cell`), per user and weekday, and per user.

    `hours_by_type` holds a bitmask of active hours for each event type, followed by one for all types combined.
    """
    dimensions = {
        "day_of_week": utc_weekday("event_ts"),
        "hour": utc_hour("event_ts"),
        "step": coalesce(event_type_index(), lit(_CUBE_TYPES.index("other"))),
    }
    hour_bit = expr("shiftleft(1, hour)")
    hour_masks = [
        bit_or(when(col("step") == type_index, hour_bit))
        for type_index in range(len(_CUBE_TYPES))
    ]
    return (
        filter_valid_timestamps(events)
        .withColumns(dimensions)
        .groupingSets(
            [list(dimensions), ["user_id", "day_of_week"], ["user_id"]],
            "user_id",
            *dimensions
        )
        .agg(
            has("hour").alias("is_cell"),
            array(*hour_masks, bit_or(hour_bit)).alias("hours_by_type"),
            count("*").alias("events"),
            F.sum(col("duration").cast("double")).alias("duration_sum"),
            count("duration").alias("durations"),
        )
        .drop("hour", "step")
    )


def _explode_cube_cells(summaries: DataFrame) -> DataFrame:
    """Explode each summary into one row per weekday, hour and type (`step`) it contributes to, including subtotals."""
    weekday = col("day_of_week")
    weekdays = when(col("is_cell"), array(weekday, lit(None))).otherwise(array(weekday))
    return (
        summaries.withColumn("day_of_week", explode(weekdays))
        .select("*", posexplode("hours_by_type").alias("step", "hours"))
        .filter(has("hours"))
        .withColumn("hour", explode(lit([*range(HOURS_PER_DAY), None])))
        .filter(~has("hour") | (getbit("hours", "hour") == 1))
    )


def peak_playback_concurrency(events: DataFrame) -> DataFrame:
    """Return each movie's playback count, peak concurrency and the time the peak was first reached."""
    is_playback_start = (
        has("movie_id")
        & col("event_type").isin("view", "resume")
        & has_valid_duration()
    )
    playbacks = events.filter(is_playback_start).select(*EVENT_COLUMNS)
    start = unix_micros("event_ts")
    end = start + col("duration").cast("bigint") * SECOND
    return peak_overlap(
        filter_valid_timestamps(playbacks),
        HotKeys.of(playbacks, ["movie_id"]),
        start,
        end,
    ).select(
        "movie_id",
        col("intervals").alias("playbacks"),
        col("peak").alias("peak_playbacks"),
        timestamp_micros("peak_at").alias("peak_at"),
    )


@dataset_job
def hourly_load_trend(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Build a zero-filled hourly series per event type, with its 24-hour moving average and prior-week value."""
    return hourly_traffic_trend(read_history(spark, data_dir), period)


@dataset_job
def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity by weekday, hour and event type with all subtotals; a null dimension marks a subtotal."""
    return weekly_cube(read_history(spark, data_dir))


@dataset_job
def peak_concurrent_playbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each movie's peak number of concurrent playbacks and when it was first reached."""
    return peak_playback_concurrency(read_history(spark, data_dir))
