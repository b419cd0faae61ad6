"""Predict how a user will rate a movie and whether they will complete it.

Both predictions are the global mean plus a user effect and a movie effect. This also handles
cold-start users and movies, whose effects default to zero.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, lit, when

from cinetally.functions.clock import micros_between
from cinetally.functions.events import (
    COMPLETION_TIMEOUT,
    has,
    has_valid_rating,
    filter_valid_timestamps,
)
from cinetally.operators.effects import fit_effects, materialize_by_user
from cinetally.periods import TRAINING_PERIOD
from cinetally.plans.engagement import first_viewings
from cinetally.registry import dataset_job
from cinetally.schema import RATING_RANGE
from cinetally.sources.dataset import read_history

ITERATIONS = 3
# A binary outcome is less informative than a star rating, so completion needs stronger regularisation.
RATING_DAMPING = 3
COMPLETION_DAMPING = 8


def rating_predictions(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on ratings before `cutoff` and predict ratings for user-movie pairs first rated at or after it."""
    is_before_cutoff = col("event_ts") < cutoff
    ratings = materialize_by_user(
        filter_valid_timestamps(
            events.filter(has("user_id", "movie_id") & has_valid_rating())
        )
        .groupBy("user_id", "movie_id")
        .agg(
            avg(when(is_before_cutoff, col("rating"))).alias("past_rating"),
            avg("rating").alias("actual_rating"),
        ),
        "rated-pairs",
    )
    model = fit_effects(
        ratings.filter(has("past_rating")), "past_rating", RATING_DAMPING, ITERATIONS
    )
    return model.predict(
        ratings.filter(~has("past_rating")).drop("past_rating"),
        "predicted_rating",
        *RATING_RANGE
    )


def completion_predictions(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on first views whose completion window closed before `cutoff` and score first views at or after it."""
    completed_in_time = (
        micros_between("view_time", "complete_time") <= COMPLETION_TIMEOUT
    )
    viewings = first_viewings(events.filter(col("event_type").isin("view", "complete")))
    viewings = materialize_by_user(
        viewings.select(
            "user_id",
            "movie_id",
            "view_time",
            coalesce(completed_in_time, lit(False)).alias("completed"),
        ),
        "first-viewings",
    )
    training_viewings = viewings.filter(
        micros_between("view_time", lit(cutoff)) > COMPLETION_TIMEOUT
    )
    training_examples = training_viewings.withColumn(
        "outcome", col("completed").cast("double")
    )
    model = fit_effects(training_examples, "outcome", COMPLETION_DAMPING, ITERATIONS)
    return model.predict(
        viewings.filter(col("view_time") >= cutoff), "probability", 0, 1
    )


@dataset_job
def predict_ratings(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_PERIOD.end
) -> DataFrame:
    """Return predicted and actual ratings for user-movie pairs first rated at or after `cutoff`."""
    return rating_predictions(read_history(spark, data_dir), cutoff)


@dataset_job
def predict_completion(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_PERIOD.end
) -> DataFrame:
    """Return the four-hour completion probability and actual outcome of each first view at or after `cutoff`."""
    return completion_predictions(read_history(spark, data_dir), cutoff)
