"""Behavioural segmentation and anomaly detection for user accounts."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    greatest,
    lit,
    log,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from cinetally.functions.clock import (
    DAY,
    MINUTE,
    floor_div,
    time_bucket_index,
    utc_hour,
)
from cinetally.functions.events import (
    has,
    is_type,
    is_view,
    filter_valid_timestamps,
    with_event_timestamp,
)
from cinetally.registry import dataset_job
from cinetally.sources.dataset import read_history
from cinetally.workspace import materialize

SEGMENTS = 5
EVENING_HOURS = (18, 23)
NIGHT_HOURS = (1, 6)
# Fraction of accounts, those with the lowest anomaly scores, used as the baseline.
NORMAL_SHARE = 0.95

_SEGMENT_FEATURES = ("log_events", "complete_share", "pause_share", "evening_share")
_TIME_BUCKET_WIDTH = 10 * MINUTE
# Additive smoothing, so that one or two events do not produce an extreme ratio or look like a burst.
_SMOOTHING = 10
# Added to each feature's variance to keep the covariance invertible when a feature is constant in the baseline.
_VARIANCE_FLOOR = 1e-3


def segments(events: DataFrame, num_segments: int = SEGMENTS) -> DataFrame:
    """Compute four behavioural features per user and assign a `segment` by k-means on the standardised features."""
    total = count("*")
    features = (
        log(total),
        count_if(is_type("complete")) / total,
        count_if(is_type("pause")) / total,
        count_if(utc_hour("event_ts").between(*EVENING_HOURS)) / total,
    )
    users = (
        filter_valid_timestamps(events.filter(has("user_id")))
        .groupBy("user_id")
        .agg(*features)
        .toDF("user_id", *_SEGMENT_FEATURES)
    )
    users = materialize(users, "user-features")
    scaled_features = _standardise_features(users, _SEGMENT_FEATURES)
    if not scaled_features:
        return users.withColumn("segment", lit(0))
    user_vectors = users.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(
        k=num_segments, predictionCol="segment", maxIter=40, tol=0.01, seed=1
    ).fit(user_vectors)
    return model.transform(user_vectors).drop("features")


def _standardise_features(df: DataFrame, feature_names: Sequence[str]) -> list[Column]:
    """Return the non-constant features, scaled to zero mean and unit variance."""
    moments = df.agg(
        *[struct(avg(name), zeroifnull(stddev_pop(name))) for name in feature_names]
    ).first()
    return [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(feature_names, moments)
        if stddev > 1e-12
    ]


def account_scores(events: DataFrame) -> DataFrame:
    """Return each account's Mahalanobis distance from the baseline (`score`) and most extreme feature (`main_reason`).

    The baseline is estimated twice. The second pass excludes the outliers found in the first, so that
    a few extreme bots cannot mask themselves by skewing the estimate.
    """
    accounts = materialize(_account_features(events), "account-features")
    feature_names = [
        name for name in accounts.columns if name not in ("user_id", "event_count")
    ]
    initial_scores = _scored(accounts, accounts, feature_names)
    threshold = initial_scores.agg(percentile_approx("score", NORMAL_SHARE)).first()[0]
    scored = _scored(
        accounts, initial_scores.filter(col("score") <= lit(threshold)), feature_names
    )
    return scored.select("user_id", "event_count", "score", "main_reason")


def _account_features(events: DataFrame) -> DataFrame:
    """Build features for detecting bots (volume, event rate, active hours) and shared logins (concurrent playback)."""
    aggregations = {
        "events": count("*"),
        "views": count_if(is_view()),
        "completes": count_if(is_type("complete")),
        "at_night": count_if(utc_hour("event_ts").between(*NIGHT_HOURS)),
        "several_movies": F.min("movie_id") != F.max("movie_id"),
    }
    bucket_stats = (
        with_event_timestamp(events.filter(has("user_id")))
        .groupBy(
            "user_id", time_bucket_index("event_ts", _TIME_BUCKET_WIDTH).alias("slot")
        )
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
    )
    # Events without a timestamp have a null `slot`. They count towards an account's volume but not its event rate.
    active_days = greatest(
        count_distinct(floor_div(col("slot"), DAY // _TIME_BUCKET_WIDTH)), lit(1)
    )
    max_bucket_events = F.max(when(has("slot"), col("events")).otherwise(1))
    features = {
        "event_count": F.sum("events"),
        "volume": log(F.sum("events")),
        "burst_size": log(max_bucket_events + _SMOOTHING),
        "hours_per_day": log(greatest(count("slot"), lit(1)) / active_days),
        "night_use": F.sum("at_night") / (F.sum("events") + _SMOOTHING),
        "finishing": F.sum("completes") / (F.sum("views") + _SMOOTHING),
        "parallel_movies": count_if(has("slot") & col("several_movies"))
        / (count("slot") + _SMOOTHING),
    }
    return bucket_stats.groupBy("user_id").agg(
        *[feature.alias(name) for name, feature in features.items()]
    )


def _scored(
    accounts: DataFrame, baseline: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Score accounts by Mahalanobis distance from `baseline`.

    Spark computes the moments; only the small covariance matrix is inverted on the driver.
    """
    means, covariance = baseline.agg(
        array(*[zeroifnull(avg(name)) for name in feature_names]),
        array(
            *[
                array(*[zeroifnull(covar_pop(*sorted((a, b)))) for b in feature_names])
                for a in feature_names
            ]
        ),
    ).first()
    covariance = np.array(covariance) + _VARIANCE_FLOOR * np.eye(len(feature_names))
    whitening = np.linalg.inv(np.linalg.cholesky(covariance)).tolist()
    stddevs = np.sqrt(np.diag(covariance)).tolist()

    deviations = [col(name) - mean for name, mean in zip(feature_names, means)]
    whitened = [
        sum(weight * deviation for weight, deviation in zip(row, deviations) if weight)
        for row in whitening
    ]
    z_scores = [
        struct(F.abs(deviation / stddev).alias("deviations"), lit(name).alias("name"))
        for name, deviation, stddev in zip(feature_names, deviations, stddevs)
    ]
    score = sqrt(sum(component**2 for component in whitened))
    return accounts.withColumns(
        {"score": score, "main_reason": greatest(*z_scores)["name"]}
    )


@dataset_job
def viewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by event volume and their share of complete, pause and evening events."""
    return segments(read_history(spark, data_dir))


@dataset_job
def unusual_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's anomaly score and most extreme feature to surface bots and shared logins."""
    return account_scores(read_history(spark, data_dir))
