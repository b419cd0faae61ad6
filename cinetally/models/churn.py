"""Churn prediction: the probability that a user is inactive for a full week.

Training uses a cutoff one week before the end of the known period: features come from activity before the
cutoff, and the label is inactivity in the week after it. The model then scores features from the full period.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    log1p,
    when,
)

from cinetally.functions.clock import DAY, micros_between
from cinetally.functions.events import has, filter_valid_timestamps
from cinetally.periods import TRAINING_PERIOD, Period
from cinetally.registry import dataset_job
from cinetally.sources.dataset import read_history
from cinetally.workspace import materialize

HORIZON_DAYS = 7
HALF_LIFE_DAYS = 7


def churn_risks(events: DataFrame, known: Period) -> DataFrame:
    """Train on the `known` period and return the predicted `risk` and actual `churned` outcome for its active users."""
    if known.days <= HORIZON_DAYS:
        raise ValueError(
            f"learning about churn takes more than {HORIZON_DAYS} days of history"
        )
    active_days = materialize(
        filter_valid_timestamps(events.filter(has("user_id")))
        .filter(known.extended(HORIZON_DAYS).contains("event_ts"))
        .groupBy("user_id", known.day_of("event_ts").alias("day"))
        .agg(F.max("event_ts").alias("last_seen")),
        "active-days",
    )
    examples = materialize(
        _build_activity_features(active_days, known.extended(-HORIZON_DAYS)),
        "churn-examples",
    )
    total_count, churned_count = examples.agg(count("*"), count_if("churned")).first()
    if 0 < churned_count < total_count:
        labelled = examples.select(
            array_to_vector(col("habits")), col("churned").cast("double")
        )
        model = LogisticRegression(regParam=0.01, tol=1e-9).fit(
            labelled.toDF("features", "label")
        )
        terms = [
            col("habits")[index] * float(weight)
            for index, weight in enumerate(model.coefficients.toArray())
        ]
        risk = 1 / (1 + exp(-(sum(terms) + model.intercept)))
    else:
        # Fall back to the smoothed base rate when either class has no examples.
        risk = lit((churned_count + 1) / (total_count + 2))
    return _build_activity_features(active_days, known).select(
        "user_id", "last_seen", "churned", risk.alias("risk")
    )


def _build_activity_features(active_days: DataFrame, known: Period) -> DataFrame:
    """Build each user's features as of the end of `known`. Daily granularity makes them robust to duplicates and bursts."""
    day = col("day")
    is_before_cutoff = day < known.days
    last_seen = F.max(when(is_before_cutoff, col("last_seen")))
    idle_days = micros_between(last_seen, lit(known.end)) / DAY
    active_day_ratio = count_if(is_before_cutoff) / (
        known.days - F.min(when(is_before_cutoff, day)) + 2
    )
    decayed_activity = F.sum(
        when(is_before_cutoff, F.pow(0.5, (known.days - day) / HALF_LIFE_DAYS))
    )
    return (
        active_days.filter(day < known.days + HORIZON_DAYS)
        .groupBy("user_id")
        .agg(
            last_seen.alias("last_seen"),
            bool_and(is_before_cutoff).alias("churned"),
            array(
                log1p(idle_days), log(active_day_ratio), log1p(decayed_activity)
            ).alias("habits"),
        )
        .filter(has("last_seen"))
    )


@dataset_job
def predict_churn(
    spark: SparkSession, data_dir: str, known: Period = TRAINING_PERIOD
) -> DataFrame:
    """Predict next-week churn risk for each user active in `known`, alongside the actual outcome."""
    return churn_risks(read_history(spark, data_dir), known)
