"""Item-to-item recommendations.

The model is a set of association rules: A -> B holds when viewers of A watch B at a clearly higher rate
than users overall, and the excess rate is the rule's weight. A user's score for a movie is the sum of the
rule weights from the movies they viewed. Movies that match no rule fall back to popularity ranking, so
every user gets a full list without a cross join against the catalogue.
"""

import math
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    broadcast,
    col,
    collect_list,
    explode,
    inline,
    least,
    lit,
    sequence,
    size,
    struct,
    zeroifnull,
)

from cinetally.config import Settings, create_scratch_settings
from cinetally.functions.events import filter_valid_timestamps
from cinetally.operators.cooccurrence import Audiences
from cinetally.operators.joins import fits_broadcast, join_salted
from cinetally.operators.pair_counts import PairFilter
from cinetally.operators.ranking import (
    rank_order_desc,
    top_n_per_group,
    with_global_rank,
)
from cinetally.operators.skew import HotKeys
from cinetally.periods import TRAINING_PERIOD
from cinetally.plans.audiences import MIN_SHARED_VIEWERS, build_audiences
from cinetally.registry import dataset_job
from cinetally.serving.versions import replace_table
from cinetally.session import task_count
from cinetally.sources.dataset import read_history
from cinetally.workspace import materialize

RECOMMENDATIONS = 10
# Minimum margin by which a rule's confidence must exceed the recommended movie's share of all users.
# Tuned to maximise hits in the last week of the training period, using rules from the earlier weeks.
MIN_EXCESS = 0.04
# Added to a movie's viewer count to downweight chance co-occurrences among very few viewers.
AUDIENCE_DAMPING = 10
# Small enough that popularity only breaks ties between rule scores.
POPULARITY_WEIGHT = 1e-6
# Approximate limit on the candidates aggregated per task, which bounds the scores held in memory.
OFFERS_PER_TASK = 1_500_000

_SEED_KEYS = ["by_place", "prompt"]

Counts = Column | np.ndarray


def recommendations(audiences: Audiences, count: int = RECOMMENDATIONS) -> DataFrame:
    """Return the top `count` unseen movies for each user, or all of them if there are fewer."""
    views = audiences.views
    entries = collect_list(struct("movie_id", "weight"))
    array_cols = (entries[name].alias(name) for name in ("movie_id", "weight"))
    candidates = materialize(
        _generate_candidates(audiences)
        .groupBy(*_SEED_KEYS, audiences.block())
        .agg(*array_cols)
        .drop("block"),
        "offers",
    )
    # Take one extra popular movie per viewed movie, so that enough remain after excluding those already seen.
    max_rank = least(F.count("*") + count, lit(audiences.movie_count)).cast("int")
    user_max_ranks = views.groupBy("user_id").agg(max_rank.alias("depth"))
    seeds = views.select(
        "user_id", *_seed_columns(col("movie_id"), by_place=False)
    ).unionByName(
        user_max_ranks.select(
            "user_id", *_seed_columns(explode(sequence(lit(1), "depth")), by_place=True)
        )
    )
    num_partitions = max(
        task_count(views.sparkSession),
        math.ceil(
            _estimate_candidate_count(audiences, candidates, count) / OFFERS_PER_TASK
        ),
    )
    can_broadcast = fits_broadcast(candidates)

    def join_candidates(user_seeds: DataFrame, *partition_cols: str) -> DataFrame:
        if can_broadcast:
            joined = user_seeds.repartition(num_partitions, *partition_cols).join(
                broadcast(candidates), _SEED_KEYS
            )
        else:
            joined = join_salted(
                user_seeds, candidates.hint("merge"), _SEED_KEYS
            ).repartition(num_partitions, *partition_cols)
        return joined.select("user_id", inline(arrays_zip("movie_id", "weight")))

    def rank_candidates(user_candidates: DataFrame) -> DataFrame:
        scores = (
            user_candidates.groupBy("user_id", "movie_id")
            .agg(
                F.sum("weight").alias("score"),
                bool_or(col("weight").isNull()).alias("seen"),
            )
            .filter(~col("seen"))
        )
        top_movies = top_n_per_group(
            scores, ["user_id"], rank_order_desc("score", "movie_id"), count
        )
        return top_movies.select("user_id", "place", "movie_id", "score")

    # Aggregate and rank each ordinary user's candidates in one task. Spread hot users across all tasks to avoid skew.
    return HotKeys.of(views, ["user_id"]).split(
        seeds,
        ordinary=lambda df: rank_candidates(join_candidates(df, "user_id")),
        hot=lambda df: rank_candidates(
            join_candidates(df, "user_id", "prompt").repartition(
                num_partitions, "user_id", "movie_id"
            )
        ),
    )


def write_recommendations(events: DataFrame, settings: Settings) -> DataFrame:
    """Train on the views in `events` and replace the `recommendations` serving table."""
    return replace_table(
        recommendations(build_audiences(events)),
        settings.table_folder("recommendations"),
    )


def _generate_candidates(audiences: Audiences) -> DataFrame:
    """Return candidate movies and their `weight` for each seed (a viewed movie or a popularity rank).

    Each viewed movie also maps to itself with a null weight, which marks it as seen and excludes it.
    """
    user_count = max(audiences.user_count, 1)

    def compute_excess_confidence(
        shared: Counts, viewers_a: Counts, viewers_b: Counts
    ) -> Counts:
        return shared / (viewers_a + AUDIENCE_DAMPING) - viewers_b / user_count

    pairs = audiences.with_sizes(
        audiences.pairs(
            MIN_SHARED_VIEWERS,
            PairFilter(compute_excess_confidence, at_least=MIN_EXCESS),
        ),
        "a",
        "b",
    )
    weight = compute_excess_confidence(
        col("shared"), col("viewers_a"), col("viewers_b")
    )
    rules = pairs.withColumn("weight", weight).filter(col("weight") >= MIN_EXCESS)
    ranked_movies = with_global_rank(
        audiences.sizes, rank_order_desc("viewers", "movie_id")
    )
    popularity = (col("viewers") / user_count * POPULARITY_WEIGHT).alias("weight")
    seen_markers = audiences.sizes.select(
        *_seed_columns(col("movie_id"), by_place=False), "movie_id"
    )
    return (
        rules.select(
            *_seed_columns(col("movie_a"), by_place=False),
            col("movie_b").alias("movie_id"),
            "weight",
        )
        .unionByName(
            ranked_movies.select(
                *_seed_columns(col("place"), by_place=True), "movie_id", popularity
            )
        )
        .unionByName(seen_markers, allowMissingColumns=True)
    )


def _estimate_candidate_count(
    audiences: Audiences, candidates: DataFrame, count: int
) -> int:
    """Eagerly compute an upper bound on candidate rows across all users from the per-seed `candidates` lists."""
    lengths = (
        candidates.filter(~col("by_place"))
        .select("prompt", size("movie_id"))
        .toDF("movie_a", "length")
    )
    candidates_per_movie = col("length") * col("viewers_a")
    view_candidate_count = (
        audiences.with_sizes(lengths, "a")
        .agg(zeroifnull(F.sum(candidates_per_movie)))
        .first()[0]
    )
    return (
        view_candidate_count
        + audiences.view_count
        + min(count, audiences.movie_count) * audiences.user_count
    )


def _seed_columns(value: Column, by_place: bool) -> list[Column]:
    return [lit(by_place).alias("by_place"), value.alias("prompt")]


@dataset_job
def recommend_movies(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_PERIOD.end
) -> DataFrame:
    """Recommend ten unseen movies for each user, based on views before `cutoff`."""
    training_events = filter_valid_timestamps(read_history(spark, data_dir)).filter(
        col("event_ts") < cutoff
    )
    return write_recommendations(training_events, create_scratch_settings(spark))
