"""Overflow-safe bigint arithmetic and fixed-size set aggregates (sketches and fingerprints)."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_xor,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    xxhash64,
)

# A HyperLogLog sketch with 2**13 registers uses at most 8 KB and has a relative error of about 1.1%.
SKETCH_BITS = 13


def widen_integer(column: Column | str) -> Column:
    """Cast an integer to decimal so that the product of two bigints is exact and cannot overflow."""
    return (col(column) if isinstance(column, str) else column).cast("decimal(19,0)")


def distinct_sketch(column: str) -> Column:
    """Aggregate the column's distinct values into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(column, SKETCH_BITS)


def estimate_distinct_count(sketch: Column, at_most: Column) -> Column:
    """Estimate the distinct count from a sketch, capped at the input row count `at_most`."""
    return least(hll_sketch_estimate(sketch), at_most)


def fingerprint(*columns: str) -> dict[str, Column]:
    """Return two aggregates that form an order-independent 128-bit hash of a group of distinct rows."""
    return {
        half: bit_xor(xxhash64(lit(half), *columns))
        for half in ("upper_half", "lower_half")
    }
