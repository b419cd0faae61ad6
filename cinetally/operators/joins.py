"""Join a large, possibly skewed fact table to a lookup table with few rows per key.

The lookup side is broadcast when its size is known to be small. Otherwise both sides are shuffled,
and each hot key is salted across several buckets so that no task receives all of its rows.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    TimestampType,
)

from cinetally.operators.skew import HotKeys

BROADCAST_BYTES_SETTING = "spark.cinetally.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20

_WORD_BYTES = 8
_ONE_WORD_TYPES = (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    TimestampType,
)


def fits_broadcast(lookup: DataFrame, row_count: int | None = None) -> bool:
    """Return whether `lookup` is guaranteed to fit within the broadcast threshold.

    Rows are counted unless the caller provides `row_count` as an upper bound. String and array
    columns are variable-width, so they are always measured.
    """
    max_bytes = int(
        lookup.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
        )
    )
    fixed_width = _WORD_BYTES * (len(lookup.columns) + 1)
    variable_widths = [
        _max_value_bytes(field)
        for field in lookup.schema
        if not isinstance(field.dataType, _ONE_WORD_TYPES)
    ]
    if (row_count or 0) * fixed_width > max_bytes or any(
        width is None for width in variable_widths
    ):
        return False
    if row_count is not None and not variable_widths:
        return True
    row_width = sum(map(zeroifnull, variable_widths), lit(fixed_width))
    return lookup.agg(zeroifnull(F.sum(row_width))).first()[0] <= max_bytes


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    return broadcast(lookup) if fits_broadcast(lookup) else lookup


class LookupJoin:
    """The fact side of one or more joins on `keys`. Its hot keys are detected lazily and cached."""

    def __init__(
        self, facts: DataFrame, keys: Sequence[str], keep_shuffled: bool = False
    ) -> None:
        self.facts = facts
        self.keys = list(keys)
        self._keep_shuffled = keep_shuffled
        self._shuffled: DataFrame | None = None

    @classmethod
    @contextmanager
    def repeated(cls, facts: DataFrame, keys: Sequence[str]) -> Iterator["LookupJoin"]:
        """Yield a join for iterative use that shuffles and sorts the fact side at most once within the context."""
        lookup_join = cls(facts, keys, keep_shuffled=True)
        try:
            yield lookup_join
        finally:
            if lookup_join._shuffled is not None:
                lookup_join._shuffled.unpersist()

    def join(
        self, lookup: DataFrame, how: str = "inner", lookup_rows: int | None = None
    ) -> DataFrame:
        """Perform an inner, left, left semi or left anti join, broadcasting `lookup` if it fits.

        `lookup_rows` is an upper bound on its row count. If omitted, `lookup` is evaluated an extra time to measure it.
        """
        if fits_broadcast(lookup, lookup_rows):
            return self.facts.join(broadcast(lookup), self.keys, how)
        return self.join_salted(lookup, how)

    def join_salted(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Perform a shuffle join, salting hot keys by input partition id so that exact duplicates are spread too."""
        facts, keys = self.facts, self.keys
        if self._hot_keys.exist():
            num_salt_buckets = self._hot_keys.lanes()
            facts = facts.withColumn("_lane", spark_partition_id() % num_salt_buckets)
            lookup = lookup.withColumn(
                "_lane", explode(sequence(lit(0), num_salt_buckets - 1))
            )
            keys = [*keys, "_lane"]
        if self._keep_shuffled:
            if self._shuffled is None:
                self._shuffled = (
                    facts.repartition(*keys).sortWithinPartitions(*keys).persist()
                )
            facts = self._shuffled
        return facts.join(lookup, keys, how).drop("_lane")

    @cached_property
    def _hot_keys(self) -> HotKeys:
        return HotKeys.of(self.facts, self.keys)


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lookup_rows: int | None = None,
) -> DataFrame:
    """Perform a one-off `LookupJoin.join`."""
    return LookupJoin(facts, keys).join(lookup, how, lookup_rows)


def join_salted(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a one-off `LookupJoin.join_salted`, for when the broadcast size check is not worth its cost."""
    return LookupJoin(facts, keys).join_salted(lookup, how)


def _max_value_bytes(field: StructField) -> Column | None:
    """Return an upper bound on a value's size in bytes, or None if its type has no simple bound."""
    if isinstance(field.dataType, StringType):
        return octet_length(field.name).cast("bigint") + _WORD_BYTES
    if isinstance(field.dataType, ArrayType) and isinstance(
        field.dataType.elementType, _ONE_WORD_TYPES
    ):
        return (
            array_size(field.name).cast("bigint") * (_WORD_BYTES + 1) + 2 * _WORD_BYTES
        )
    return None
