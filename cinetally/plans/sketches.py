"""Approximate aggregations that use bounded-size sketches to avoid shuffling every ID or value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
)

from cinetally.config import Settings, create_scratch_settings
from cinetally.functions.clock import utc_date
from cinetally.functions.events import has, is_view, filter_valid_timestamps
from cinetally.functions.numbers import estimate_distinct_count, distinct_sketch
from cinetally.periods import REPORT_PERIOD, Period
from cinetally.registry import dataset_job
from cinetally.serving.versions import replace_table
from cinetally.sources.dataset import read_history

REACH_DAYS = 7
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# This sketch size keeps an ID's count error below 0.03% of all rows. With a 0.15% threshold,
# IDs with a share of at least 0.2% are always reported and those below 0.1% never are.
HOT_KEY_SKETCH_SIZE = 10_000
HOT_KEY_MIN_SHARE = 0.0015
# Per-task sketches are first merged within salt buckets, so no single task has to merge them all.
_MERGE_SALT_BUCKETS = 256


def estimate_reach(events: DataFrame) -> DataFrame:
    """Return the exact view count and approximate distinct viewer count per movie."""
    view_count = count("*")
    viewers = estimate_distinct_count(distinct_sketch("user_id"), at_most=view_count)
    return (
        _filter_valid_views(events)
        .groupBy("movie_id")
        .agg(view_count.alias("view_count"), viewers.alias("viewers"))
    )


def store_daily_audiences(
    events: DataFrame, period: Period, settings: Settings
) -> DataFrame:
    """Write the view count and an HLL sketch of viewers per movie and day in the period."""
    daily = (
        filter_valid_timestamps(_filter_valid_views(events))
        .filter(period.contains("event_ts"))
        .groupBy("movie_id", utc_date("event_ts").alias("event_date"))
        .agg(
            count("*").alias("view_count"), distinct_sketch("user_id").alias("audience")
        )
    )
    return replace_table(
        daily.sortWithinPartitions("event_date"),
        settings.table_folder("daily_audiences"),
    )


def rolling_reach(
    daily_audiences: DataFrame, period: Period, days: int = REACH_DAYS
) -> DataFrame:
    """Compute views and approximate viewers over a trailing window of `days`, using only the stored sketches."""
    last_window_end = least(date_add("event_date", days - 1), lit(period.last_day))
    view_count = F.sum("view_count")
    viewers = estimate_distinct_count(hll_union_agg("audience"), at_most=view_count)
    return (
        daily_audiences.filter(
            col("event_date").between(period.first_day, period.last_day)
        )
        .withColumn(
            "offset", explode(sequence(lit(0), datediff(last_window_end, "event_date")))
        )
        .groupBy("movie_id", date_add("event_date", "offset").alias("event_date"))
        .agg(view_count.alias("view_count"), viewers.alias("viewers"))
    )


def duration_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of reported durations per movie."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "duration", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        events.filter(has("movie_id", "duration"))
        .groupBy("movie_id")
        .agg(count("*").alias("duration_count"), estimates.alias("estimates"))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(quantiles)}
        )
        .drop("estimates")
    )


def find_hot_keys(events: DataFrame) -> DataFrame:
    """Find users and movies with at least `HOT_KEY_MIN_SHARE` of events, using a frequent-items sketch."""
    ids = (
        events.select(col("user_id").alias("user"), col("movie_id").alias("movie"))
        .withColumn("lane", spark_partition_id() % _MERGE_SALT_BUCKETS)
        .unpivot("lane", None, "dimension", "entity_id")
        .filter(has("entity_id"))
    )
    sketch = expr(f"approx_top_k_accumulate(entity_id, {HOT_KEY_SKETCH_SIZE})")
    merged_sketch = expr(f"approx_top_k_combine(sketch, {HOT_KEY_SKETCH_SIZE})")
    # Upper bound on the number of IDs that can reach the minimum share.
    max_hot_keys = int(1 / HOT_KEY_MIN_SHARE) * 2
    return (
        ids.groupBy("dimension", "lane")
        .agg(count("*").alias("events"), sketch.alias("sketch"))
        .groupBy("dimension")
        .agg(F.sum("events").alias("total_events"), merged_sketch.alias("sketch"))
        .select(
            "dimension",
            inline(expr(f"approx_top_k_estimate(sketch, {max_hot_keys})")),
            "total_events",
        )
        .toDF("dimension", "entity_id", "event_count", "total_events")
        .filter(col("event_count") >= col("total_events") * HOT_KEY_MIN_SHARE)
    )


def _filter_valid_views(events: DataFrame) -> DataFrame:
    return events.filter(is_view() & has("user_id", "movie_id"))


@dataset_job
def approx_movie_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each movie's approximate distinct viewer count and exact view count."""
    return estimate_reach(read_history(spark, data_dir))


@dataset_job
def approx_rolling_reach(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Estimate each movie's rolling seven-day distinct viewers by merging stored daily sketches."""
    return rolling_reach(
        store_daily_audiences(
            read_history(spark, data_dir), period, create_scratch_settings(spark)
        ),
        period,
    )


@dataset_job
def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each movie's 50th, 90th and 99th duration percentiles, which are robust to outliers."""
    return duration_quantiles(read_history(spark, data_dir))


@dataset_job
def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts and movies that dominate traffic, using bounded memory."""
    return find_hot_keys(read_history(spark, data_dir))
