"""Forecast next week's traffic from the daily and weekly seasonality of previous weeks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from cinetally.functions.clock import floor_div
from cinetally.functions.events import has, is_view, filter_valid_timestamps
from cinetally.periods import TRAINING_PERIOD, Period
from cinetally.registry import dataset_job
from cinetally.sources.dataset import read_history
from cinetally.workspace import materialize

DAYS_PER_WEEK = 7
# Expected event count at which an hour-of-week mean gets the same weight as the seasonal baseline.
TRUSTED_EVENTS = 1000
HALF_LIFE_DAYS = 7


def hourly_forecast(events: DataFrame, known: Period) -> DataFrame:
    """Return forecast and actual hourly event counts for the week after `known`.

    The seasonal baseline is the hour-of-day mean scaled by a weekday factor. The forecast shifts from
    this baseline towards the hour-of-week mean as the event volume for that hour grows.
    """
    full_period = known.extended(DAYS_PER_WEEK)
    event_hours = (
        filter_valid_timestamps(events)
        .filter(full_period.contains("event_ts"))
        .select(known.hour_of("event_ts"), lit(1))
    )
    hour_spine = events.sparkSession.range(full_period.hours, numPartitions=1).select(
        "id", lit(0)
    )
    hour = col("hour")
    hourly_counts = (
        event_hours.union(hour_spine)
        .toDF("hour", "events")
        .groupBy("hour")
        .agg(F.sum("events").alias("actual_events"))
        .withColumns(
            {
                "learned": when(hour < known.hours, col("actual_events")),
                "hour_of_day": hour % 24,
                "weekday": floor_div(hour, 24) % DAYS_PER_WEEK,
            }
        )
        .withColumn("shape", avg("learned").over(Window.partitionBy("hour_of_day")))
    )
    weekday_window = Window.partitionBy("weekday")
    hour_of_week_window = Window.partitionBy("weekday", "hour_of_day")
    weekday_factor = try_divide(
        avg("learned").over(weekday_window), avg("shape").over(weekday_window)
    )
    baseline = col("shape") * coalesce(weekday_factor, lit(1.0))
    expected_events = baseline * F.count("learned").over(hour_of_week_window)
    residual = zeroifnull(avg("learned").over(hour_of_week_window) - baseline)
    forecast = baseline + residual * expected_events / (
        expected_events + TRUSTED_EVENTS
    )
    return (
        hourly_counts.withColumn("forecast_events", forecast)
        .filter(hour >= known.hours)
        .select(
            known.start_of_hour("hour").alias("hour_start"),
            "actual_events",
            "forecast_events",
        )
    )


def movie_forecasts(events: DataFrame, known: Period) -> DataFrame:
    """Return forecast and actual daily views over the following week for each movie viewed during `known`.

    Most movies have too few views to estimate weekly seasonality, so it is pooled across all movies.
    Each movie's level is estimated by exponential smoothing.
    """
    day = col("day")
    is_training_day = col("day") < known.days
    daily_views = materialize(
        filter_valid_timestamps(events.filter(is_view() & has("movie_id")))
        .filter(known.extended(DAYS_PER_WEEK).contains("event_ts"))
        .groupBy("movie_id", known.day_of("event_ts").alias("day"))
        .count(),
        "daily-views",
    )
    seasonality = _weekly_seasonality(daily_views.filter(is_training_day), known)
    decay_weights = [
        0.5 ** ((known.days - day_index) / HALF_LIFE_DAYS)
        for day_index in range(known.days)
    ]
    exposure = sum(
        weight * seasonality[day_index % DAYS_PER_WEEK]
        for day_index, weight in enumerate(decay_weights)
    )
    level = F.sum(get(lit(decay_weights), day) * col("count")) / exposure
    actuals = [
        F.sum(when(day == known.days + offset, col("count")).otherwise(0))
        for offset in range(DAYS_PER_WEEK)
    ]
    return (
        daily_views.groupBy("movie_id")
        .agg(level.alias("level"), array(*actuals).alias("actuals"))
        .filter(has("level"))
        .select(
            "movie_id", "level", posexplode("actuals").alias("ahead", "actual_views")
        )
        .withColumn("day", col("ahead") + known.days)
        .select(
            "movie_id",
            known.date_of_day("day").alias("event_date"),
            "actual_views",
            (col("level") * get(lit(seasonality), day % DAYS_PER_WEEK)).alias(
                "forecast_views"
            ),
        )
    )


def _weekly_seasonality(daily_views: DataFrame, known: Period) -> list[float]:
    """Return mean total views per weekday, indexed from the period's first day and smoothed to avoid zeros."""
    totals = daily_views.agg(
        *[
            F.sum(when(col("day") % DAYS_PER_WEEK == weekday, col("count")))
            for weekday in range(DAYS_PER_WEEK)
        ]
    )
    smoothed_totals = [(total or 0) + 1 for total in totals.first()]
    occurrences = [
        len(range(weekday, known.days, DAYS_PER_WEEK))
        for weekday in range(DAYS_PER_WEEK)
    ]
    return [
        count / days if days else sum(smoothed_totals) / known.days
        for count, days in zip(smoothed_totals, occurrences)
    ]


@dataset_job
def forecast_hourly_load(
    spark: SparkSession, data_dir: str, known: Period = TRAINING_PERIOD
) -> DataFrame:
    """Return forecast and actual event counts for each hour of the week after the `known` period."""
    return hourly_forecast(read_history(spark, data_dir), known)


@dataset_job
def forecast_movie_views(
    spark: SparkSession, data_dir: str, known: Period = TRAINING_PERIOD
) -> DataFrame:
    """Return forecast and actual daily views per movie for the week after the `known` period."""
    return movie_forecasts(read_history(spark, data_dir), known)
