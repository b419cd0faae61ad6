"""Exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, shiftright

from cinetally.functions.clock import floor_div
from cinetally.operators.joins import join_lookup

# Bits per radix digit. A 64-bit value takes four passes, and no task sorts more than 2**16 rows per group.
_DIGIT_BITS = 16
_VALUE_BITS = 64


def exact_percentiles(
    df: DataFrame, key_col: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the nearest-rank percentile of the bigint `value_col` per `key_col` and `percent`, ignoring nulls.

    Spark's built-in `percentile` collects a group's values in one task. This uses radix selection, which
    locates the target rank digit by digit and shuffles only counts. `df` is scanned once per digit, so it
    should be materialized.
    """
    df = df.filter(col(value_col).isNotNull())
    group_counts = df.groupBy(key_col).count()
    target_count = group_counts.count() * len(percentiles)
    rank = floor_div(col("count") * col("percent") + 99, 100)
    targets = group_counts.withColumn(
        "percent", explode(lit(list(percentiles)))
    ).select(key_col, "percent", rank.alias("rank"))

    preceding_count = F.sum("count").over(
        Window.partitionBy(key_col, "percent").orderBy("cell")
    ) - col("count")
    join_keys = [key_col]
    for shift in reversed(range(0, _VALUE_BITS, _DIGIT_BITS)):
        prefix = shiftright(value_col, shift)
        prefixes = df.select(
            key_col,
            prefix.alias("cell"),
            shiftright(prefix, _DIGIT_BITS).alias("parent"),
        )
        targets = (
            join_lookup(prefixes, targets, join_keys, lookup_rows=target_count)
            .groupBy(key_col, "percent", "rank", "cell")
            .count()
            .withColumn("rank", col("rank") - preceding_count)
            .filter(col("rank").between(1, col("count")))
            .select(key_col, "percent", "rank", col("cell").alias("parent"))
        )
        join_keys = [key_col, "parent"]
    return targets.select(key_col, "percent", col("parent").alias(value_col))
