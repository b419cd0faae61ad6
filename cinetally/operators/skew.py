"""Detect hot keys with too many rows for one task, so that only they incur the cost of skew handling.

Rows are counted per hash bucket instead of per key. The number of buckets scales with cluster size
rather than data volume, which keeps the count's memory use, shuffle and result small.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, map_from_arrays, pmod, when, xxhash64

from cinetally.session import task_count

# A key with at most this many rows is never hot, however small the table is.
ROWS_PER_SALT_SETTING = "spark.cinetally.rowsPerLane"
_DEFAULT_ROWS_PER_SALT = 10_000

_MIN_BUCKETS = 1024
_BUCKETS_PER_TASK = 8

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class HotKeys:
    """The hash buckets of `keys` that hold more than half the average number of rows per task.

    `lanes_by_bucket` maps each hot bucket to the number of salts needed to split it down to that size. A non-skewed
    key that hashes to a hot bucket is treated as hot, which adds a little overhead but does not affect results.
    """

    keys: tuple[Column | str, ...]
    buckets: int
    lanes_by_bucket: Mapping[int, int]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[Column | str]) -> "HotKeys":
        """Detect hot keys by eagerly counting `df`, reading only the key columns."""
        spark = df.sparkSession
        num_tasks = task_count(spark)
        num_buckets = max(_MIN_BUCKETS, _BUCKETS_PER_TASK * num_tasks)
        counts = dict(df.groupBy(_hash_bucket(keys, num_buckets)).count().collect())
        min_rows_per_salt = int(
            spark.conf.get(ROWS_PER_SALT_SETTING, str(_DEFAULT_ROWS_PER_SALT))
        )
        rows_per_salt = max(min_rows_per_salt, sum(counts.values()) / (2 * num_tasks))
        salt_counts = {
            bucket: math.ceil(count / rows_per_salt)
            for bucket, count in counts.items()
            if count > rows_per_salt
        }
        return cls(tuple(keys), num_buckets, salt_counts)

    def exist(self) -> bool:
        return bool(self.lanes_by_bucket)

    def is_hot(self) -> Column:
        return _hash_bucket(self.keys, self.buckets).isin(list(self.lanes_by_bucket))

    def lanes(self) -> Column:
        """Return the number of salts for each row's key, which is 1 unless the key is hot."""
        salt_counts = map_from_arrays(
            lit(list(self.lanes_by_bucket)), lit(list(self.lanes_by_bucket.values()))
        )
        return when(
            self.is_hot(), salt_counts[_hash_bucket(self.keys, self.buckets)]
        ).otherwise(1)

    def split(self, df: DataFrame, ordinary: Transform, hot: Transform) -> DataFrame:
        """Apply separate per-key transforms to non-skewed and hot keys, and union the results.

        `ordinary` receives its rows partitioned by key, so all its aggregations and windows reuse that one
        shuffle. `hot` receives the remaining rows as is, and must never shuffle a whole key into one partition.
        """
        if not self.exist():
            return ordinary(df.repartition(*self.keys))
        is_hot = self.is_hot()
        return ordinary(df.filter(~is_hot).repartition(*self.keys)).unionByName(
            hot(df.filter(is_hot))
        )


def _hash_bucket(keys: Sequence[Column | str], num_buckets: int) -> Column:
    return pmod(xxhash64(*keys), lit(num_buckets)).cast("int")
