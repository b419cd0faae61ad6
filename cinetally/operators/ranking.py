"""Rank rows without sorting a whole group or table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from cinetally.workspace import materialize


def rank_order_desc(measure: str, tie_breaker: str) -> list[Column]:
    """Return the sort order for all rankings: `measure` descending, then `tie_breaker` ascending with nulls last."""
    return [desc(measure), asc_nulls_last(tie_breaker)]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with their 1-based rank as `place`.

    Spark plans this as a window group limit on both sides of the shuffle, so each task shuffles at most
    `n` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).filter(col("place") <= n)


def with_global_rank(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add each row's 1-based rank in a total order as `place`.

    Rows are range-partitioned, sorted and numbered within each partition. Only one summary row per
    partition is then shuffled to a single task to compute the partition offsets.
    """
    numbered = df.orderBy(*order).withColumns(
        {"_task": spark_partition_id(), "_number": monotonically_increasing_id()}
    )
    numbered = materialize(numbered, "places")
    preceding_count = F.sum("size").over(Window.orderBy("_task")) - col("size")
    partition_offsets = (
        numbered.groupBy("_task")
        .agg(count("*").alias("size"), F.min("_number").alias("first"))
        .select("_task", (preceding_count - col("first") + 1).alias("_shift"))
    )
    rank = (col("_number") + col("_shift")).cast("int")
    return numbered.join(broadcast(partition_offsets), "_task").select(
        *df.columns, rank.alias("place")
    )
