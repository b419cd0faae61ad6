"""Co-viewing jobs: movie similarity, movie clusters, frequent itemsets and user similarity."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from cinetally.functions.events import has, is_view
from cinetally.operators.cooccurrence import Audiences, jaccard
from cinetally.operators.graphs import connected_components
from cinetally.operators.joins import join_lookup
from cinetally.operators.minhash import similar_users
from cinetally.operators.pair_counts import PairFilter
from cinetally.operators.ranking import rank_order_desc, top_n_per_group
from cinetally.registry import dataset_job
from cinetally.sources.dataset import read_history
from cinetally.workspace import materialize

# Pairs with fewer shared viewers than this are treated as noise.
MIN_SHARED_VIEWERS = 3
NUM_NEIGHBOURS = 10
MIN_EDGE_SIMILARITY = 0.25
# An itemset is frequent if at least this many users, and this fraction of all users, viewed all its movies.
MIN_SUPPORT_COUNT = 5
MIN_SUPPORT_FRACTION = Fraction(1, 200)
# Minimum movie count for a user to be compared, and minimum Jaccard similarity for a pair to be reported.
MIN_MOVIES_PER_USER = 10
MIN_USER_SIMILARITY = 0.5


def build_audiences(events: DataFrame) -> Audiences:
    return Audiences.of(events.filter(is_view() & has("user_id", "movie_id")))


def nearest_movies(
    audiences: Audiences, num_neighbours: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Return each movie's nearest neighbours by the Jaccard similarity of their audiences."""
    order = rank_order_desc("similarity", "movie_b")
    neighbours = top_n_per_group(
        _pair_similarities(audiences, best=num_neighbours),
        ["movie_a"],
        order,
        num_neighbours,
    )
    return neighbours.select(
        col("movie_a").alias("movie_id"),
        "place",
        col("movie_b").alias("other_movie_id"),
        col("shared").alias("shared_viewers"),
        "similarity",
    )


def movie_clusters(audiences: Audiences) -> DataFrame:
    """Cluster movies by connected components of the similarity graph, using the smallest movie id as cluster id."""
    similar_pairs = _pair_similarities(audiences, at_least=MIN_EDGE_SIMILARITY).filter(
        col("similarity") >= MIN_EDGE_SIMILARITY
    )
    edges = similar_pairs.filter("movie_a < movie_b").withColumnsRenamed(
        {"movie_a": "source", "movie_b": "target"}
    )
    components = connected_components(edges, audiences.movie_count).withColumnRenamed(
        "node", "movie_id"
    )
    members = audiences.sizes.join(components, "movie_id", "left")
    members = materialize(
        members.withColumn("component", coalesce("component", "movie_id")), "clusters"
    )
    clusters = members.groupBy("component").agg(
        F.min("movie_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return join_lookup(
        members, clusters, ["component"], lookup_rows=audiences.movie_count
    ).drop("component", "viewers")


def frequent_itemsets(audiences: Audiences) -> DataFrame:
    """Return frequent movie pairs and triples with their `lift` over the support expected under independence."""
    user_count = audiences.user_count
    min_support = max(MIN_SUPPORT_COUNT, math.ceil(user_count * MIN_SUPPORT_FRACTION))
    pairs = materialize(audiences.pairs(min_support), "frequent-pairs")
    itemsets = audiences.with_sizes(
        audiences.triples(pairs, min_support).unionByName(
            pairs, allowMissingColumns=True
        ),
        *"abc",
    )
    # Give a pair's missing third item a support of 1 so it does not affect the lift.
    item_supports = [
        coalesce(f"viewers_{side}", lit(user_count)) / user_count for side in "abc"
    ]
    lift = col("shared") / user_count / math.prod(item_supports)
    return itemsets.select(
        "movie_a",
        "movie_b",
        "movie_c",
        col("shared").alias("viewers"),
        lift.alias("lift"),
    )


def _pair_similarities(audiences: Audiences, **filter_kwargs: float) -> DataFrame:
    """Return pairs in both directions with their Jaccard similarity, a superset of those passing the `PairFilter`."""
    pair_filter = PairFilter(
        lambda shared, viewers, other_viewers: shared
        / (viewers + other_viewers - shared),
        **filter_kwargs,
    )
    pairs = audiences.with_sizes(
        audiences.pairs(MIN_SHARED_VIEWERS, pair_filter), "a", "b"
    )
    return pairs.select(
        "movie_a",
        "movie_b",
        "shared",
        jaccard("shared", "viewers_a", "viewers_b").alias("similarity"),
    )


@dataset_job
def co_viewed_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build "viewers also watched" lists: each movie's ten nearest neighbours by audience overlap."""
    return nearest_movies(build_audiences(read_history(spark, data_dir)))


@dataset_job
def movie_audience_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of movies, such as series, connected by high audience overlap."""
    return movie_clusters(build_audiences(read_history(spark, data_dir)))


@dataset_job
def frequent_movie_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently co-viewed movie pairs and triples, as candidates for bundles and recommendation shelves."""
    return frequent_itemsets(build_audiences(read_history(spark, data_dir)))


@dataset_job
def approx_similar_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users who viewed mostly the same movies. May miss a few pairs, but has no false positives."""
    pairs = similar_users(
        build_audiences(read_history(spark, data_dir)),
        MIN_MOVIES_PER_USER,
        MIN_USER_SIMILARITY,
    )
    return pairs.withColumnRenamed("shared", "shared_movies")
