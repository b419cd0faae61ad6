"""Up-next suggestions, trained on historical events in the batch layer and applied to every live view.

For each movie, the model lists the movies most often viewed shortly before or after it. Popular movies pad
short lists and are the fallback for new movies. It uses no user features, so new accounts need no special handling.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_union,
    coalesce,
    col,
    collect_list,
    lit,
    nullif,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, IntegerType, LongType

from cinetally.config import Settings
from cinetally.functions.events import has, filter_valid_timestamps
from cinetally.functions.selections import VIEWS
from cinetally.operators.cooccurrence import symmetrize_pairs
from cinetally.operators.joins import join_lookup
from cinetally.operators.ranking import rank_order_desc, top_n_per_group
from cinetally.periods import LAYER_CUTOFF
from cinetally.plans.movies import view_paths
from cinetally.registry import dataset_job
from cinetally.schema import struct_of
from cinetally.serving.versions import VersionedTable
from cinetally.sources.dataset import read_history
from cinetally.streaming.runner import (
    KeyedTable,
    StreamJob,
    replay_settings,
    await_queries,
)
from cinetally.workspace import materialize

SUGGESTIONS = 10
# Maximum number of steps between co-occurring views. Closer views get a higher weight.
STEPS = 3

UP_NEXT = KeyedTable(
    "up_next",
    struct_of(
        msg_partition=IntegerType(),
        msg_offset=LongType(),
        user_id=IntegerType(),
        movie_id=IntegerType(),
        suggestions=ArrayType(IntegerType()),
    ),
    ("msg_partition", "msg_offset"),
)
# The row with a null `movie_id` lists the most viewed movies, plus one extra in case the current movie is among them.
_MODEL_SCHEMA = struct_of(movie_id=IntegerType(), followers=ArrayType(IntegerType()))


def train_up_next(events: DataFrame, settings: Settings) -> None:
    """Train on the views in `events` and replace the stored model."""
    movie_sequence = array(
        "movie_id", *[f"next_{step}.movie_id" for step in range(1, STEPS + 1)]
    )
    cooccurrences = (
        view_paths(events, STEPS)
        .select("movie_id", posexplode(movie_sequence))
        .toDF("movie_a", "steps", "movie_b")
    )
    closeness = F.sum(STEPS + 2 - col("steps")).alias("closeness")
    pairs = materialize(
        symmetrize_pairs(cooccurrences.filter(has("movie_b")))
        .groupBy("movie_a", "movie_b")
        .agg(closeness),
        "followers",
    )
    # A movie's closeness to itself is proportional to its view count, so self-pairs give the popularity ranking.
    candidates = pairs.withColumn("movie_id", nullif("movie_a", "movie_b"))
    top_candidates = top_n_per_group(
        candidates,
        ["movie_id"],
        rank_order_desc("closeness", "movie_b"),
        SUGGESTIONS + 1,
    )
    related_movies = sort_array(collect_list(struct("place", "movie_b")))[
        "movie_b"
    ].alias("followers")
    _model_table(events.sparkSession, settings).replace(
        top_candidates.groupBy("movie_id").agg(related_movies)
    )


def start_up_next(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Start a streaming query that appends ten suggestions per live view, using the latest stored model."""
    job = StreamJob(spark, settings, UP_NEXT.name)
    sink = UP_NEXT.log(spark, settings)

    def write_suggestions(views: DataFrame, batch_id: int) -> None:
        model = _model_table(spark, settings).read()
        popular_movies = [
            movie
            for row in model.filter(~has("movie_id")).collect()
            for movie in row.followers
        ]
        candidates = array_union(
            coalesce("followers", array()), lit(popular_movies).cast("array<int>")
        )
        suggestions = F.slice(array_remove(candidates, col("movie_id")), 1, SUGGESTIONS)
        enriched_views = join_lookup(views, model, ["movie_id"], "left").withColumn(
            "suggestions", suggestions
        )
        sink.write(job.in_few_files(enriched_views), batch_id)

    views = (
        job.events(VIEWS)
        .filter(has("user_id", "movie_id"))
        .select(*UP_NEXT.schema.names[:-1])
    )
    return job.on_each_batch(views, write_suggestions)


def _model_table(spark: SparkSession, settings: Settings) -> VersionedTable:
    return VersionedTable(spark, settings.table_folder("up_next_model"), _MODEL_SCHEMA)


@dataset_job
def stream_up_next_job(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = LAYER_CUTOFF - timedelta(days=1),
) -> DataFrame:
    """Train the up-next model on views before `cutoff` and suggest ten movies for every live view."""
    settings = replay_settings(spark, data_dir)
    train_up_next(
        filter_valid_timestamps(read_history(spark, data_dir)).filter(
            col("event_ts") < cutoff
        ),
        settings,
    )
    await_queries(start_up_next(spark, settings))
    return UP_NEXT.read(spark, settings)
