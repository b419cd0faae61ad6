"""Movie embeddings in which movies watched in similar contexts have similar vectors.

Like word2vec, this factorises the positive pointwise mutual information (PPMI) of movies that co-occur in a
sequence (Levy and Goldberg, 2014). It runs subspace iteration on the aggregated counts, using joins and sums.
Initial vectors are derived from the movie ids, so the result does not depend on partitioning.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    explode,
    from_json,
    lit,
    log1p,
    posexplode,
    sqrt,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cinetally.functions.events import evaluate_once, has
from cinetally.operators.cooccurrence import symmetrize_pairs
from cinetally.operators.joins import LookupJoin, join_lookup
from cinetally.plans.movies import view_paths
from cinetally.registry import dataset_job
from cinetally.sources.dataset import read_history
from cinetally.workspace import materialize

DIMENSIONS = 16
# Context window: views up to this many steps apart count as co-occurring.
CONTEXT_STEPS = 3
ITERATIONS = 4


def embeddings(events: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Return a unit-length `embedding` for every viewed movie, so that dot products are cosine similarities.

    Each embedding is the weighted mean of the factors of co-occurring movies, which reduces noise for rare movies.
    """
    affinities = materialize(_compute_affinities(events), "movie-affinities")
    movies = affinities.filter(col("movie_a") == col("movie_b")).select(
        col("movie_a").alias("movie_id")
    )
    movie_count = movies.count()
    dims = range(dimensions)
    factors = movies.withColumn(
        "embedding", array(*[xxhash64("movie_id", lit(dim)) / 2.0**63 for dim in dims])
    )
    with LookupJoin.repeated(affinities, ["movie_b"]) as affinity_join:

        def multiply_by_affinities(vectors: DataFrame) -> DataFrame:
            joined = affinity_join.join(
                vectors.withColumnRenamed("movie_id", "movie_b"),
                lookup_rows=movie_count,
            )
            sums = array(
                *[F.sum(col("strength") * col("embedding")[dim]) for dim in dims]
            )
            return materialize(
                joined.groupBy("movie_a").agg(sums).toDF("movie_id", "embedding"),
                "movie-factors",
            )

        for _ in range(ITERATIONS):
            factors = _orthonormalise(multiply_by_affinities(factors), dimensions)
        smoothed = _l2_normalise(multiply_by_affinities(_l2_normalise(factors)))
    return smoothed.withColumn("embedding", col("embedding").cast("array<float>"))


def _orthonormalise(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Return the nearest embedding matrix with orthonormal columns, collecting only the small Gram matrix."""
    products = [F.sum(col("col") * col("embedding")[dim]) for dim in range(dimensions)]
    gram = np.zeros((dimensions, dimensions))
    for dim, *row in (
        vectors.select("embedding", posexplode("embedding"))
        .groupBy("pos")
        .agg(*products)
        .collect()
    ):
        gram[dim] = row
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_nonzero = eigenvalues > eigenvalues[-1] * 1e-12
    whitening = (
        eigenvectors[:, is_nonzero]
        / np.sqrt(eigenvalues[is_nonzero])
        @ eigenvectors[:, is_nonzero].T
    )
    whitening_rows = from_json(
        lit(json.dumps(whitening.tolist())), "array<array<double>>"
    )
    return vectors.withColumn(
        "embedding", transform(whitening_rows, lambda row: _dot(row, col("embedding")))
    )


def _l2_normalise(vectors: DataFrame) -> DataFrame:
    vector = col("embedding")
    with_norm = vectors.withColumn("length", evaluate_once(sqrt(_dot(vector, vector))))
    return with_norm.select(
        "movie_id",
        transform(vector, lambda value: value / col("length")).alias("embedding"),
    )


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def _compute_affinities(events: DataFrame) -> DataFrame:
    """Return movie pairs that co-occur more often than their popularity predicts, with smoothed PMI as `strength`.

    Each movie is also paired with itself at strength 1, so movies with no co-occurrences still get an embedding.
    """
    context = array(
        "movie_id", *[f"next_{step}.movie_id" for step in range(1, CONTEXT_STEPS + 1)]
    )
    pairs = (
        view_paths(events, CONTEXT_STEPS)
        .select("movie_id", explode(context))
        .toDF("movie_a", "movie_b")
    )
    counts = materialize(
        symmetrize_pairs(pairs.filter(has("movie_b")))
        .groupBy("movie_a", "movie_b")
        .count(),
        "movie-company",
    )
    totals = counts.groupBy("movie_a").agg(F.sum("count").alias("total"))
    movie_count, grand_total = totals.agg(count("*"), F.sum("total")).first()
    for side in "ab":
        join_key = f"movie_{side}"
        counts = join_lookup(
            counts,
            totals.toDF(join_key, f"total_{side}"),
            [join_key],
            lookup_rows=movie_count,
        )
    expected = col("total_a") / lit(grand_total) * col("total_b")
    strength = when(col("movie_a") == col("movie_b"), 1.0).otherwise(
        log1p("count") - log1p(expected)
    )
    return counts.select("movie_a", "movie_b", strength.alias("strength")).filter(
        col("strength") > 0
    )


@dataset_job
def movie_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a unit vector per movie from viewing sequences, for similarity search and recommenders."""
    return embeddings(read_history(spark, data_dir))
