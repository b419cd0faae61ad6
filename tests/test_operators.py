"""Check the generic operators against brute-force reference implementations."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lit,
    spark_partition_id,
    unix_micros,
)

from cinetally.functions.clock import SECOND, floor_div
from cinetally.operators.joins import (
    BROADCAST_BYTES_SETTING,
    fits_broadcast,
    join_lookup,
)
from cinetally.operators.quantiles import exact_percentiles
from cinetally.operators.ranking import with_global_rank
from cinetally.operators.sequences import (
    peak_overlap,
    adaptive_time_bucket,
    with_leads,
    with_next_match,
)
from cinetally.operators.skew import HotKeys
from cinetally.session import with_default_conf
from tests.support import assert_rows, at, collect_rows, table

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    keys = [1, 1, 1, None, 4] * 20 + [2, 3]
    facts_df = table(
        spark, [(key, row_id) for row_id, key in enumerate(keys)], "key int, n int"
    )
    lookup_df = table(
        spark,
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (5, "e")],
        "key int, label string",
    )
    assert_rows(
        join_lookup(facts_df, lookup_df, ["key"], how, lookup_rows=5),
        collect_rows(facts_df.join(lookup_df, "key", how)),
    )


def test_salted_join_spreads_duplicate_rows_across_partitions(spark, as_if_large):
    facts_df = spark.range(800, numPartitions=8).select(
        (col("id") >= 0).cast("int").alias("key")
    )
    with with_default_conf(spark, NO_COALESCE_CONF):
        joined_df = join_lookup(
            facts_df, table(spark, [(1, "a")], "key int, label string"), ["key"]
        )
        rows_per_partition = Counter(
            collect_rows(joined_df.select(spark_partition_id()))
        )
    assert rows_per_partition.total() == 800 and max(rows_per_partition.values()) <= 400


def test_broadcast_requires_known_size_within_threshold(spark):
    schema = "key int, text string, items array<int>, other map<string,int>"
    df = table(spark, [(1, "x" * 600, [1] * 60, {"a": 1})], schema)
    with with_default_conf(spark, {BROADCAST_BYTES_SETTING: "1000"}):
        assert fits_broadcast(df.select("key"), 62) and fits_broadcast(spark.range(62))
        assert not fits_broadcast(df.select("key"), 63) and not fits_broadcast(
            spark.range(63)
        )
        assert fits_broadcast(df.select("text"), 1) and fits_broadcast(
            df.select("items"), 1
        )
        assert not fits_broadcast(df.select("text", "items"), 1)
        assert not fits_broadcast(df.select("other"), 1)


def test_only_skewed_keys_use_hot_key_branch(spark, as_if_large):
    df = table(
        spark, [[key] for key in [7, None] * 100 + list(range(10, 60)) * 2], "key int"
    )
    result_df = HotKeys.of(df, ["key"]).split(
        df,
        ordinary=lambda part: part.withColumn("hot", lit(0)),
        hot=lambda part: part.withColumn("hot", lit(1)),
    )
    assert_rows(result_df, [(key, int(key in (7, None))) for [key] in collect_rows(df)])


@pytest.mark.parametrize("steps", [1, 3])
def test_with_leads_spans_buckets_of_varying_size(spark, steps):
    rng = random.Random(1)
    positions = {
        1: rng.sample(range(-150, 150), 200),
        2: rng.sample(range(300), 25),
        None: [4],
    }
    df = table(
        spark,
        [(key, position) for key in positions for position in positions[key]],
        "key int, position bigint",
    )
    leads_df = with_leads(
        df, ["key"], ["position"], floor_div(col("position"), 12), steps
    )
    expected = []
    for key, values in positions.items():
        padded = sorted(values) + [None] * steps
        expected += [
            (key, *padded[index : index + steps + 1]) for index in range(len(values))
        ]
    assert_rows(
        leads_df.select(
            "key", "position", *[f"next_{step + 1}.position" for step in range(steps)]
        ),
        expected,
    )


def test_adaptive_time_bucket_splits_skewed_minute(spark, as_if_large):
    timestamps = [
        *range(-60 * SECOND, 0, SECOND // 50),
        *range(0, 6000 * SECOND, SECOND),
    ]
    df = table(spark, [(1, ts) for ts in timestamps], "key int, instant bigint")
    bucketed_rows = sorted(
        collect_rows(
            df.select("instant", adaptive_time_bucket(df, ["key"], col("instant")))
        )
    )
    buckets = [bucket for _, bucket in bucketed_rows]
    assert buckets == sorted(buckets) and max(Counter(buckets).values()) == 60


def test_with_next_match_handles_equal_timestamps_and_distant_buckets(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice([1, 1, 2]), at(seconds=20 * rng.randrange(150)), rng.random() < 0.1)
        for _ in range(300)
    ]
    df = table(spark, rows, "key int, t timestamp, hit boolean")
    matched_df = with_next_match(
        df, ["key"], "t", "hit", adaptive_time_bucket(df, ["key"], unix_micros("t"))
    )
    matches = [(key, ts) for key, ts, is_match in rows if is_match]
    next_matches = [
        min((t for k, t in matches if k == key and t >= ts), default=None)
        for key, ts, _ in rows
    ]
    assert_rows(
        matched_df, [(*row, next_match) for row, next_match in zip(rows, next_matches)]
    )


@pytest.mark.parametrize("size", ["spark", "as_if_large"])
@pytest.mark.parametrize("latest", [False, True])
def test_peak_overlap_counts_distinct_half_open_intervals(spark, request, latest, size):
    request.getfixturevalue(size)
    rng = random.Random(3)
    starts = [
        (rng.choice([1, 1, 1, 2]), 15 * SECOND * rng.randrange(-60, 60))
        for _ in range(200)
    ]
    intervals = [
        (key, start, start + 15 * SECOND * rng.randint(1, 9)) for key, start in starts
    ]
    intervals += [(3, 0, 5), (3, 5, 9)]
    expected = []
    for key in (1, 2, 3):
        key_intervals = [
            (start, end)
            for interval_key, start, end in intervals
            if interval_key == key
        ]
        overlap_counts = {
            ts: sum(start <= ts < end for start, end in key_intervals)
            for ts, _ in key_intervals
        }
        peaks = [
            ts
            for ts, count in overlap_counts.items()
            if count == max(overlap_counts.values())
        ]
        expected.append(
            (
                key,
                len(key_intervals),
                max(overlap_counts.values()),
                max(peaks) if latest else min(peaks),
            )
        )
    rows = [(row_id, *interval) for row_id, interval in enumerate(intervals)]
    df = table(
        spark, rows + rows[:30], "number int, key int, since bigint, until bigint"
    )
    assert_rows(
        peak_overlap(df, HotKeys.of(df, ["key"]), col("since"), col("until"), latest),
        expected,
    )


def test_percentiles_are_exact_over_full_bigint_range(spark):
    rng = random.Random(4)
    groups = {
        1: [
            rng.choice([-1, 1]) * rng.getrandbits(rng.randint(1, 63))
            for _ in range(333)
        ]
        + [-(2**63), 2**63 - 1],
        2: [5] * 99 + [6],
        3: [-1],
    }
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        (1, None),
        (4, None),
    ]
    percentiles = [1, 50, 99, 100]
    result_df = exact_percentiles(
        table(spark, rows, "key int, value bigint"), "key", "value", percentiles
    )
    ranks = [
        (key, pct, math.ceil(len(groups[key]) * pct / 100))
        for key in groups
        for pct in percentiles
    ]
    assert_rows(
        result_df,
        [(key, pct, sorted(groups[key])[rank - 1]) for key, pct, rank in ranks],
    )


def test_global_rank_is_consecutive_across_partitions(spark):
    values = random.Random(5).sample(range(1000), 300)
    with with_default_conf(spark, NO_COALESCE_CONF):
        df = table(spark, [[value] for value in [None, *values]], "value int")
        ranked_df = with_global_rank(df, [desc_nulls_last("value")])
    assert_rows(
        ranked_df,
        [
            (value, rank)
            for rank, value in enumerate([*sorted(values, reverse=True), None], 1)
        ],
    )
