"""Find users with near-identical movie sets using MinHash LSH, avoiding an all-pairs comparison.

1. Deduplicate identical sets, so exact duplicates add no comparisons and are never missed.
2. For each *band*, randomly permute the catalogue and bucket each set by its first few movies
   (bottom-k MinHash). Sets collide only if they share all of these, so one popular movie is not enough.
3. Take all pairs in a small bucket as candidates. Split hot buckets with the prefix filter of Xiao, Wang,
   Lin and Yu (2008), which has no false negatives.
4. Prune spurious collisions inside the join with the bitmap filter of Sandes, Teodoro and Melo (2020),
   which also has no false negatives.
5. Verify every remaining candidate against the full sets, so reported values are exact.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from cinetally.functions.numbers import fingerprint
from cinetally.operators.cooccurrence import Audiences, jaccard
from cinetally.operators.joins import join_lookup, join_salted
from cinetally.session import task_count
from cinetally.workspace import materialize

# Probability of missing a pair exactly at the threshold; it drops quickly at higher similarities.
FALSE_NEGATIVE_RATE = 0.01
# Buckets with more sets than this are split further by the prefix filter.
HOT_BUCKET_THRESHOLD = 128
# Number of movies in a bucket key (the k in bottom-k), independent of the user count.
BUCKET_MOVIES = 3

_BITMAP_WORDS = ("low_bits", "high_bits")
_SET_COLUMNS = ("set", "size", *_BITMAP_WORDS)
_EPSILON = 1e-9


def similar_users(
    audiences: Audiences,
    min_movies: int,
    threshold: float,
    crowded: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return pairs `user_a` < `user_b` with Jaccard `similarity` >= `threshold`, and their `shared` movie count."""
    users = _with_set_ids(audiences, min_movies)
    user_count = users.count()
    distinct_sets = users.filter(col("user_id") == col("set"))
    set_movies = join_lookup(
        audiences.views, distinct_sets, ["user_id"], lookup_rows=user_count
    )
    movie_lists = materialize(
        set_movies.select("*", audiences.block())
        .repartition(task_count(users.sparkSession), "set", "block")
        .groupBy(*_SET_COLUMNS, "block")
        .agg(collect_list("movie_id").alias("movies")),
        "movie-sets",
    )
    band_size, num_bands = lsh_band_params(min_movies, threshold)
    buckets = _assign_lsh_buckets(
        movie_lists, band_size, num_bands, in_blocks=audiences.blocks > 1
    )
    candidates = _find_candidate_pairs(
        buckets, set_movies, audiences, threshold, crowded
    )
    similar_pairs = _with_exact_overlap(candidates, movie_lists).filter(
        col("similarity") >= threshold
    )
    duplicate_pairs = distinct_sets.filter(col("copies") > 1).select(
        "set", "set", "size", lit(1.0)
    )
    return _expand_to_user_pairs(
        similar_pairs.union(duplicate_pairs), users, user_count
    )


def lsh_band_params(min_movies: int, threshold: float) -> tuple[int, Column]:
    """Return the band size and the number of bands a set of a given `size` needs to meet `FALSE_NEGATIVE_RATE`.

    Two sets collide in a band if the lowest-hashed movies of their union are all shared. The worst case is
    a pair exactly at the threshold with the smallest overlap their sizes allow.
    """
    min_overlap = math.ceil(min_movies * _min_overlap_fraction(threshold) - _EPSILON)
    band_size = min(BUCKET_MOVIES, min_overlap)
    if threshold >= 1:
        return band_size, lit(1)
    overlap = greatest(col("size") * threshold, lit(min_overlap))
    collision_prob = math.prod(
        (overlap - i) / (overlap / threshold - i) for i in range(band_size)
    )
    return band_size, ceil(math.log(FALSE_NEGATIVE_RATE) / log1p(-collision_prob)).cast(
        "int"
    )


def _min_overlap_fraction(threshold: float) -> float:
    """Return the minimum fraction of the smaller set that must be shared to reach `threshold`."""
    return 2 * threshold / (1 + threshold)


def _with_set_ids(audiences: Audiences, min_movies: int) -> DataFrame:
    """Assign each user with enough movies a `set` id: the lowest user id with the same 128-bit fingerprint."""
    fingerprint_cols = fingerprint("movie_id")
    bitmap_cols = [
        F.expr(
            f"bit_or(if(bit DIV 64 = {word_index}, shiftleft(1L, bit % 64), 0L))"
        ).alias(word)
        for word_index, word in enumerate(_BITMAP_WORDS)
    ]
    fingerprints = materialize(
        audiences.views.withColumn(
            "bit", pmod(F.hash("movie_id"), lit(64 * len(_BITMAP_WORDS)))
        )
        .groupBy("user_id")
        .agg(
            count("*").alias("size"),
            *[expr.alias(name) for name, expr in fingerprint_cols.items()],
            *bitmap_cols,
        )
        .filter(col("size") >= min_movies),
        "fingerprints",
    )
    dedup_keys = ["size", *fingerprint_cols]
    distinct_sets = fingerprints.groupBy(*dedup_keys).agg(
        F.min("user_id").alias("set"), count("*").alias("copies")
    )
    users = join_lookup(
        fingerprints,
        distinct_sets,
        dedup_keys,
        lookup_rows=audiences.view_count // min_movies,
    )
    return materialize(users.select("user_id", "copies", *_SET_COLUMNS), "set-ids")


def _assign_lsh_buckets(
    movie_lists: DataFrame, band_size: int, num_bands: Column, in_blocks: bool
) -> DataFrame:
    """Assign each set to one LSH `bucket` per band."""

    def bottom_k(hashes: Column) -> Column:
        return F.slice(sort_array(hashes), 1, band_size).alias("firsts")

    hashes = transform("movies", lambda movie: xxhash64("band", movie))
    signatures = movie_lists.withColumn(
        "band", explode(sequence(lit(1), num_bands))
    ).select(*_SET_COLUMNS, "band", bottom_k(hashes))
    if in_blocks:
        signatures = signatures.groupBy(*_SET_COLUMNS, "band").agg(
            bottom_k(flatten(collect_list("firsts")))
        )
    return materialize(
        signatures.select(*_SET_COLUMNS, xxhash64("firsts").alias("bucket")),
        "minhash-buckets",
    )


def _find_candidate_pairs(
    buckets: DataFrame,
    set_movies: DataFrame,
    audiences: Audiences,
    threshold: float,
    crowded: int,
) -> DataFrame:
    """Return distinct candidate pairs of sets, with the smaller set as `set_a`."""
    hot_buckets = materialize(
        buckets.groupBy("bucket").count().filter(col("count") > crowded).drop("count"),
        "crowds",
    )
    hot_bucket_count = hot_buckets.count()
    small_df = join_lookup(
        buckets, hot_buckets, ["bucket"], "left_anti", hot_bucket_count
    )
    pairs = (
        _with_side_suffix(small_df, "a", "bucket")
        .join(_with_side_suffix(small_df, "b", "bucket").hint("merge"), "bucket")
        .drop("bucket")
    )
    if hot_bucket_count:
        hot_df = join_lookup(
            buckets, hot_buckets, ["bucket"], "left_semi", hot_bucket_count
        )
        pairs = pairs.unionByName(
            _prefix_filter_pairs(hot_df, set_movies, audiences, threshold)
        )
    candidates = pairs.filter(_passes_bitmap_filter(threshold)).select(
        "set_a", "set_b", "size_a", "size_b"
    )
    return materialize(candidates.distinct(), "similar-candidates")


def _passes_bitmap_filter(threshold: float) -> Column:
    """Build the bitmap filter: the bitmaps' Hamming distance is a lower bound on the sets' symmetric difference."""
    size_a, size_b = col("size_a"), col("size_b")
    is_ordered = (size_a < size_b) | (
        (size_a == size_b) & (col("set_a") < col("set_b"))
    )
    hamming_distance = sum(
        bit_count(col(f"{word}_a").bitwiseXOR(col(f"{word}_b")))
        for word in _BITMAP_WORDS
    )
    min_symmetric_diff = greatest(hamming_distance, size_b - size_a)
    return is_ordered & (
        min_symmetric_diff
        <= (size_a + size_b) * (1 - _min_overlap_fraction(threshold)) + _EPSILON
    )


def _prefix_filter_pairs(
    buckets: DataFrame, set_movies: DataFrame, audiences: Audiences, threshold: float
) -> DataFrame:
    """Return same-bucket pairs whose rarest-first prefixes overlap, a necessary condition for similarity."""
    hot_set_movies = join_lookup(
        set_movies, buckets.select("set").distinct(), ["set"], "left_semi"
    )
    # A movie can be the first shared one only if the suffix starting at it covers enough of the set.
    suffix_fraction = (col("size") - col("place") + 1) / col("size") + _EPSILON
    rarest = _rank_by_rarity(hot_set_movies, audiences).select(
        "set", "movie_id", suffix_fraction.alias("remaining")
    )
    rarest = materialize(rarest.filter(col("remaining") >= threshold), "rarest-movies")
    prefixes = materialize(join_salted(rarest, buckets, ["set"]), "set-prefixes")
    join_keys = ["bucket", "movie_id"]
    index_prefixes = prefixes.filter(
        col("remaining") >= _min_overlap_fraction(threshold)
    )
    return join_salted(
        _with_side_suffix(prefixes, "b", *join_keys),
        _with_side_suffix(index_prefixes, "a", *join_keys),
        join_keys,
    ).drop(*join_keys)


def _rank_by_rarity(set_movies: DataFrame, audiences: Audiences) -> DataFrame:
    """Rank each set's movies rarest first as `place`, sorting movies only within a (set, viewers, block) partition."""
    with_viewers = join_lookup(
        set_movies, audiences.sizes, ["movie_id"], lookup_rows=audiences.movie_count
    )
    with_viewers = materialize(
        with_viewers.select("set", "size", "movie_id", "viewers", audiences.block()),
        "sized-members",
    )
    group_keys = ["set", "viewers", "block"]
    offset = F.sum("count").over(Window.partitionBy("set").orderBy(*group_keys)) - col(
        "count"
    )
    group_offsets = (
        with_viewers.groupBy(*group_keys).count().withColumn("ahead", offset)
    )
    rank = col("ahead") + row_number().over(
        Window.partitionBy(*group_keys).orderBy("movie_id")
    )
    return with_viewers.join(group_offsets, group_keys).withColumn("place", rank)


def _with_side_suffix(df: DataFrame, side: str, *join_keys: str) -> DataFrame:
    return df.select(
        *join_keys, *[col(name).alias(f"{name}_{side}") for name in _SET_COLUMNS]
    )


def _with_exact_overlap(candidates: DataFrame, movie_lists: DataFrame) -> DataFrame:
    """Compute each candidate pair's exact overlap and similarity by summing per-block intersection sizes."""
    movie_lists = movie_lists.select("set", "block", "movies")
    lists_a, lists_b = (
        movie_lists.toDF(f"set_{side}", "block", f"movies_{side}") for side in "ab"
    )
    return (
        join_lookup(
            join_lookup(candidates, lists_a, ["set_a"]), lists_b, ["set_b", "block"]
        )
        .groupBy("set_a", "set_b", "size_a", "size_b")
        .agg(F.sum(size(array_intersect("movies_a", "movies_b"))).alias("shared"))
        .select(
            "set_a",
            "set_b",
            "shared",
            jaccard("shared", "size_a", "size_b").alias("similarity"),
        )
    )


def _expand_to_user_pairs(
    set_pairs: DataFrame, users: DataFrame, user_count: int
) -> DataFrame:
    """Expand set pairs into user pairs. The joins fan out only to result pairs and their symmetric duplicates."""
    users_a, users_b = (
        users.select("set", "user_id").toDF(f"set_{side}", f"user_{side}")
        for side in "ab"
    )
    with_user_a = join_lookup(set_pairs, users_a, ["set_a"], lookup_rows=user_count)
    repartitioned = with_user_a.repartition(
        task_count(users.sparkSession), "user_a", "set_b"
    )
    user_cols = ("user_a", "user_b")
    return (
        join_lookup(repartitioned, users_b, ["set_b"], lookup_rows=user_count)
        .filter((col("set_a") != col("set_b")) | (col("user_a") < col("user_b")))
        .select(
            least(*user_cols).alias("user_a"),
            greatest(*user_cols).alias("user_b"),
            "shared",
            "similarity",
        )
    )
