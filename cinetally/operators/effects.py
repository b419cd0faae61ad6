"""Decompose observed values into a global mean, a user effect and a movie effect."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    zeroifnull,
)

from cinetally.operators.joins import LookupJoin, join_lookup
from cinetally.workspace import materialize


@dataclass(frozen=True)
class EffectsModel:
    """A fitted additive effects model. `mean` is None if the training data was empty."""

    mean: float | None
    users: DataFrame
    movies: DataFrame
    user_count: int
    movie_count: int

    def predict(
        self, pairs: DataFrame, output_col: str, low: float, high: float
    ) -> DataFrame:
        """Add the prediction for each `user_id` and `movie_id`, clamped between `low` and `high`.

        Unknown users and movies have an effect of zero. An empty model predicts the midpoint of the range.
        """
        joined = join_lookup(pairs, self.users, ["user_id"], "left", self.user_count)
        joined = join_lookup(
            joined, self.movies, ["movie_id"], "left", self.movie_count
        )
        mean = (low + high) / 2 if self.mean is None else self.mean
        prediction = mean + zeroifnull("user_effect") + zeroifnull("movie_effect")
        return joined.select(
            *pairs.columns,
            least(greatest(prediction, lit(low)), lit(high)).alias(output_col),
        )


def materialize_by_user(observations: DataFrame, label: str) -> DataFrame:
    """Materialize rows clustered by user to reduce the shuffle size of per-user aggregations.

    Rebalancing, unlike plain repartitioning, splits the skewed partition of a hot user.
    """
    return materialize(
        observations.hint("rebalance", "user_id").sortWithinPartitions("user_id"), label
    )


def fit_effects(
    observations: DataFrame, target_col: str, damping: float, iterations: int
) -> EffectsModel:
    """Fit by alternating least squares: solve for movie effects with user effects fixed, then vice versa.

    `damping` is the number of pseudo-observations at the mean, which shrinks effects with little data towards
    zero. `observations` is read twice per iteration and should come from `materialize_by_user`.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    mean, user_count, movie_count = observations.agg(
        avg(target_col), count_distinct("user_id"), count_distinct("movie_id")
    ).first()
    residuals = observations.select(
        "user_id", "movie_id", (col(target_col) - (mean or 0.0)).alias("residual")
    )

    def solve_effects(df: DataFrame, side: str, fixed_side: str) -> DataFrame:
        effect = F.sum(col("residual") - col(f"{fixed_side}_effect")) / (
            count("*") + damping
        )
        return df.groupBy(f"{side}_id").agg(effect.alias(f"{side}_effect"))

    with (
        LookupJoin.repeated(residuals, ["user_id"]) as by_user,
        LookupJoin.repeated(residuals, ["movie_id"]) as by_movie,
    ):
        with_user_effects = residuals.withColumn("user_effect", lit(0.0))
        for _ in range(iterations):
            movie_effects = materialize(
                solve_effects(with_user_effects, "movie", fixed_side="user"),
                "movie-effects",
            )
            user_effects = solve_effects(
                by_movie.join(movie_effects, lookup_rows=movie_count),
                "user",
                fixed_side="movie",
            )
            with_user_effects = by_user.join(user_effects, lookup_rows=user_count)
    return EffectsModel(mean, user_effects, movie_effects, user_count, movie_count)
