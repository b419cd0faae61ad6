"""Movie audiences and exact counts of shared viewers for movie pairs and triples."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from cinetally.functions.events import evaluate_once
from cinetally.functions.numbers import fingerprint
from cinetally.operators.joins import join_lookup
from cinetally.operators.pair_counts import PairFilter, count_pairs
from cinetally.session import task_count
from cinetally.workspace import materialize

# Approximate limit on the length of each per-user movie array.
MOVIES_PER_BLOCK = 1 << 16
# Approximate limit on the views read per tile, even for a movie that every user viewed.
VIEWS_PER_SHARD = 10_000_000


@dataclass(frozen=True)
class Audiences:
    """Distinct user-movie pairs (`views`) and the `viewers` count of each movie (`sizes`)."""

    views: DataFrame
    sizes: DataFrame
    view_count: int
    movie_count: int
    movies_per_block: int = MOVIES_PER_BLOCK
    views_per_shard: int = VIEWS_PER_SHARD

    @classmethod
    def of(cls, views: DataFrame) -> "Audiences":
        """Deduplicate and materialize pairs of `user_id` and `movie_id`, which must be non-null."""
        views = materialize(views.select("user_id", "movie_id").distinct(), "audiences")
        sizes = materialize(
            views.groupBy("movie_id").agg(count("*").alias("viewers")), "audience-sizes"
        )
        view_count, movie_count = sizes.agg(
            zeroifnull(F.sum("viewers")), count("*")
        ).first()
        return cls(views, sizes, view_count, movie_count)

    @cached_property
    def user_count(self) -> int:
        return self.views.select("user_id").distinct().count()

    @property
    def blocks(self) -> int:
        return _parts(self.movie_count, self.movies_per_block)

    def block(self) -> Column:
        """Return the hash bucket of `movie_id` as a `block` column."""
        return pmod(F.hash("movie_id"), lit(self.blocks)).alias("block")

    def with_sizes(self, df: DataFrame, *sides: str) -> DataFrame:
        """For each side, such as "a", add the audience size of `movie_a` as `viewers_a`."""
        return self._with_movie_column(df, self.sizes, "viewers", sides)

    def pairs(
        self, min_shared: int, pair_filter: PairFilter | None = None
    ) -> DataFrame:
        """Return pairs `movie_a` < `movie_b` whose `shared` viewer count is at least `min_shared`.

        With `pair_filter`, pairs are returned in both orders, and those it rejects for `movie_a` may be pruned.
        """
        movie_lists = self._movie_lists(self.sizes.filter(col("viewers") >= min_shared))
        movie_lists = movie_lists.withColumns(
            {
                "anchor": lit(0),
                "shards": lit(_parts(self.view_count, self.views_per_shard)),
            }
        )
        pairs = count_pairs(
            movie_lists, min_shared, self.movie_count, self.blocks, pair_filter
        )
        return pairs.drop("anchor").toDF("movie_a", "movie_b", "shared")

    def triples(self, pairs: DataFrame, min_shared: int) -> DataFrame:
        """Return triples `movie_a` < `movie_b` < `movie_c` and their `shared` viewer count from materialized `pairs`.

        Each triple is counted as a pair among the viewers of its least viewed movie, the *anchor*. Only the
        anchor's more popular partners in `pairs` are eligible, so each viewer's list is pruned to those first.
        This avoids most of the cost of scanning the largest audiences.
        """
        links = symmetrize_pairs(self.with_sizes(pairs, "a", "b"))
        links = links.filter(
            array("viewers_a", "movie_a") < array("viewers_b", "movie_b")
        )
        links = materialize(
            links.withColumnsRenamed({"movie_a": "anchor", "movie_b": "movie_id"}),
            "anchor-links",
        )
        partners = links.groupBy("anchor", self.block()).agg(
            collect_list("movie_id").alias("partners")
        )
        anchors = links.groupBy("anchor").agg(
            ceil(F.sum("shared") / self.views_per_shard).alias("shards")
        )

        # Audience sizes are only needed by a pair filter, which triples do not use.
        linked_movies = links.select(
            explode(array("anchor", "movie_id")).alias("movie_id"),
            lit(0).alias("viewers"),
        )
        full_lists = self._distinct_lists(linked_movies.distinct()).withColumn(
            "viewers", array().cast("array<int>")
        )
        viewers = full_lists.select("user_id", explode("movies").alias("anchor"))
        viewers = join_lookup(
            viewers, anchors, ["anchor"], lookup_rows=self.movie_count
        )
        viewers = viewers.repartition(
            task_count(pairs.sparkSession), "anchor", "user_id"
        )
        pruned_lists = (
            join_lookup(
                join_lookup(viewers, full_lists, ["user_id"]),
                partners,
                ["anchor", "block"],
            )
            .withColumn("movies", evaluate_once(array_intersect("movies", "partners")))
            .drop("partners")
            .filter(size("movies") > 0)
        )
        sorted_movies = sort_array(array("anchor", "movie", "partner"))
        movie_cols = [
            sorted_movies[index].alias(f"movie_{side}")
            for index, side in enumerate("abc")
        ]
        return count_pairs(
            pruned_lists, min_shared, self.movie_count, self.blocks
        ).select(*movie_cols, "shared")

    def _movie_lists(self, eligible_movies: DataFrame) -> DataFrame:
        """Collect the eligible viewed `movies` in ascending order, with their `viewers` counts, per user and block."""
        entries = sort_array(collect_list(struct("movie_id", "viewers")))
        return (
            join_lookup(
                self.views, eligible_movies, ["movie_id"], lookup_rows=self.movie_count
            )
            .groupBy("user_id", self.block())
            .agg(
                entries["movie_id"].alias("movies"), entries["viewers"].alias("viewers")
            )
            .withColumn("weight", lit(1))
        )

    def _distinct_lists(self, eligible_movies: DataFrame) -> DataFrame:
        """Materialize `_movie_lists` deduplicated to one user per movie set, with the set's user count as `weight`."""
        movie_lists = materialize(
            self._movie_lists(eligible_movies).drop("weight"), "movie-lists"
        )
        fingerprint_cols = fingerprint("movies")
        representative_users = (
            movie_lists.groupBy("user_id")
            .agg(*[expr.alias(name) for name, expr in fingerprint_cols.items()])
            .groupBy(*fingerprint_cols)
            .agg(F.min("user_id").alias("user_id"), count("*").alias("weight"))
        )
        return materialize(
            movie_lists.join(representative_users.drop(*fingerprint_cols), "user_id"),
            "distinct-lists",
        )

    def _with_movie_column(
        self, df: DataFrame, movies: DataFrame, column: str, sides: Iterable[str]
    ) -> DataFrame:
        for side in sides:
            lookup = movies.select("movie_id", column).toDF(
                f"movie_{side}", f"{column}_{side}"
            )
            df = join_lookup(df, lookup, [f"movie_{side}"], "left", self.movie_count)
        return df


def _parts(total: int, part_size: int) -> int:
    return max(1, math.ceil(total / part_size))


def jaccard(shared: str, size_a: str, size_b: str) -> Column:
    """Return the Jaccard similarity: intersection size divided by union size."""
    return col(shared) / (col(size_a) + col(size_b) - col(shared))


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each row plus a copy with its `_a` and `_b` columns swapped, in a single scan of `pairs`."""
    prefixes = [
        name.removesuffix("_a") for name in pairs.columns if name.endswith("_a")
    ]
    common_cols = [name for name in pairs.columns if not name.endswith(("_a", "_b"))]

    def build_pair_struct(sides: str) -> Column:
        renamed = [
            col(f"{prefix}_{old}").alias(f"{prefix}_{new}")
            for prefix in prefixes
            for old, new in zip(sides, "ab")
        ]
        return struct(*renamed)

    return pairs.select(
        *common_cols, inline(array(build_pair_struct("ab"), build_pair_struct("ba")))
    )
