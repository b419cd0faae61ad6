"""Movie analytics: daily rankings, view anomalies, bias-adjusted ratings and PageRank."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    sqrt,
    unix_micros,
    when,
)

from cinetally.functions.clock import parse_time, utc_date
from cinetally.functions.events import (
    has,
    has_valid_rating,
    is_view,
    filter_valid_timestamps,
)
from cinetally.functions.numbers import widen_integer
from cinetally.operators.effects import fit_effects, materialize_by_user
from cinetally.operators.graphs import pagerank
from cinetally.operators.joins import join_lookup
from cinetally.operators.ranking import rank_order_desc, top_n_per_group
from cinetally.operators.sequences import deduplicate_with_leads
from cinetally.operators.skew import HotKeys
from cinetally.periods import REPORT_PERIOD, Period
from cinetally.registry import dataset_job
from cinetally.schema import RATING_RANGE
from cinetally.sources.dataset import read_history
from cinetally.workspace import materialize

RANKING_SIZE = 20
# Length of the trailing baseline window, and the absolute z-score above which a day is anomalous.
BASELINE_DAYS = 7
ANOMALY_Z_THRESHOLD = 3
RATING_DAMPING = 5
RATING_ITERATIONS = 10
PAGERANK_ITERATIONS = 20


def rank_movies_by_day(events: DataFrame, top_n: int = RANKING_SIZE) -> DataFrame:
    """Return the most viewed movies per date, with their share of views and previous day's rank.

    The previous rank may be far outside the top N. It is computed by counting higher-ranked movies,
    which avoids sorting a full day's catalogue in a single task.
    """
    views = filter_valid_timestamps(events.filter(is_view() & has("movie_id")))
    daily = views.groupBy(utc_date("event_ts").alias("event_date"), "movie_id").agg(
        count("*").alias("view_count")
    )
    daily = materialize(daily, "daily-views")
    top_movies = materialize(
        top_n_per_group(
            daily, ["event_date"], rank_order_desc("view_count", "movie_id"), top_n
        ),
        "chart",
    )

    join_keys = ["event_date", "movie_id"]
    previous_day = daily.withColumn("event_date", date_add("event_date", 1))
    top_movies_previous_day = previous_day.join(top_movies, join_keys, "left_semi")
    candidates = previous_day.toDF("event_date", "rival_id", "rival_views")
    ranks_at_or_above = (col("rival_views") > col("view_count")) | (
        (col("rival_views") == col("view_count")) & (col("rival_id") <= col("movie_id"))
    )
    previous_ranks = (
        join_lookup(
            candidates,
            top_movies_previous_day,
            ["event_date"],
            lookup_rows=top_movies.count(),
        )
        .filter(ranks_at_or_above)
        .groupBy(*join_keys)
        .agg(count("*").cast("int").alias("previous_place"))
    )
    totals = daily.groupBy("event_date").agg(F.sum("view_count").alias("all_views"))
    share = col("view_count") / col("all_views")
    return (
        top_movies.join(totals, "event_date")
        .join(previous_ranks, join_keys, "left")
        .select(
            "event_date",
            "place",
            "movie_id",
            "view_count",
            share.alias("view_share"),
            "previous_place",
        )
    )


def view_anomalies(events: DataFrame, period: Period) -> DataFrame:
    """Detect anomalous daily view counts per movie, using a z-score against the previous week.

    Skips the period's first week. The standard deviation is floored at one to ignore noise in low-traffic movies.
    """
    daily = (
        filter_valid_timestamps(events.filter(is_view() & has("movie_id")))
        .filter(period.contains("event_ts"))
        .groupBy("movie_id", period.day_of("event_ts").alias("viewed_on"))
        .count()
    )
    # Each count contributes to its own day and the next week's baselines, so zero-view days need no input row.
    baseline_views = when(col("day") > col("viewed_on"), col("count")).otherwise(0)
    window_stats = (
        daily.withColumn(
            "day", explode(sequence("viewed_on", col("viewed_on") + BASELINE_DAYS))
        )
        .filter(col("day").between(BASELINE_DAYS, period.days - 1))
        .groupBy("movie_id", "day")
        .agg(
            F.sum(col("count") - baseline_views).alias("view_count"),
            F.sum(baseline_views).alias("total"),
            F.sum(widen_integer(baseline_views) * widen_integer(baseline_views)).alias(
                "squares"
            ),
        )
    )
    # Scaling by the window length keeps both values integral, so a score exactly at the threshold is never flagged.
    deviation = widen_integer(col("view_count") * BASELINE_DAYS - col("total"))
    variance = greatest(
        col("squares") * BASELINE_DAYS
        - widen_integer("total") * widen_integer("total"),
        lit(BASELINE_DAYS**2),
    )
    return window_stats.filter(
        deviation * deviation > variance * ANOMALY_Z_THRESHOLD**2
    ).select(
        "movie_id",
        period.date_of_day("day").alias("event_date"),
        "view_count",
        (col("total") / BASELINE_DAYS).alias("baseline"),
        (deviation.cast("double") / sqrt(variance)).alias("score"),
    )


def get_latest_ratings(events: DataFrame) -> DataFrame:
    """Aggregate each user's latest rating per movie, breaking timestamp ties by the higher rating."""
    min_rating, max_rating = RATING_RANGE
    # Pack timestamp and rating into one number to keep this a hash aggregation. Unparseable times sort before year zero.
    event_micros = coalesce(unix_micros(parse_time(col("event_time"))), lit(-(1 << 59)))
    latest_rating = pmod(
        F.max(event_micros * (max_rating + 1) + col("rating")), lit(max_rating + 1)
    )
    return (
        _filter_valid_ratings(events)
        .groupBy("user_id", "movie_id")
        .agg(latest_rating.alias("vote"))
        .groupBy("movie_id")
        .agg(
            count("*").alias("voters"),
            avg("vote").alias("avg_rating"),
            *[
                count_if(col("vote") == stars).alias(f"stars_{stars}")
                for stars in range(min_rating, max_rating + 1)
            ],
        )
    )


def bias_adjusted_ratings(events: DataFrame) -> DataFrame:
    """Compute each movie's mean rating and its rating adjusted for user bias."""
    ratings = (
        _filter_valid_ratings(events)
        .groupBy("user_id", "movie_id")
        .agg(avg("rating").alias("vote"))
    )
    ratings = materialize_by_user(ratings, "votes")
    effects = fit_effects(ratings, "vote", RATING_DAMPING, RATING_ITERATIONS)
    return (
        ratings.groupBy("movie_id")
        .agg(count("*").alias("voters"), avg("vote").alias("avg_vote"))
        .join(effects.movies, "movie_id")
        .withColumn("adjusted_rating", col("movie_effect") + lit(effects.mean))
        .drop("movie_effect")
    )


def view_paths(events: DataFrame, num_leads: int = 1) -> DataFrame:
    """Deduplicate views and attach the same user's next `num_leads` views to each row."""
    views = events.filter(is_view() & has("user_id", "movie_id"))
    timestamped_views = filter_valid_timestamps(views).select(
        "user_id", "movie_id", "event_ts"
    )
    return deduplicate_with_leads(
        timestamped_views,
        HotKeys.of(views, ["user_id"]),
        tie_breaker="movie_id",
        steps=num_leads,
    )


def view_path_pagerank(
    events: DataFrame, iterations: int = PAGERANK_ITERATIONS
) -> DataFrame:
    """Run PageRank on the graph of movie-to-movie view transitions, excluding self-loops."""
    transitions = view_paths(events).groupBy(
        col("movie_id").alias("source"), col("next_1.movie_id").alias("target")
    )
    transitions = materialize(transitions.agg(count("*").alias("weight")), "view-steps")
    nodes = transitions.select(col("source").alias("node")).distinct()
    edges = transitions.filter(col("source") != col("target"))
    return pagerank(nodes, edges, iterations).withColumnRenamed("node", "movie_id")


def _filter_valid_ratings(events: DataFrame) -> DataFrame:
    return events.filter(has("user_id", "movie_id") & has_valid_rating())


@dataset_job
def daily_movie_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top 20 movies by views, with their view share and previous day's rank."""
    return rank_movies_by_day(read_history(spark, data_dir))


@dataset_job
def movie_view_anomalies(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Find days when a movie's views are over three standard deviations from the previous week's mean."""
    return view_anomalies(read_history(spark, data_dir), period)


@dataset_job
def current_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each movie's ratings using only the latest per user, so repeat ratings add no weight."""
    return get_latest_ratings(read_history(spark, data_dir))


@dataset_job
def adjusted_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie ratings adjusted for user bias."""
    return bias_adjusted_ratings(read_history(spark, data_dir))


@dataset_job
def movie_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score movies by PageRank over users' movie-to-movie view transitions."""
    return view_path_pagerank(read_history(spark, data_dir))
