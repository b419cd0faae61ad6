"""Aggregate events into serving tables, either individually or several in a single pass."""

import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, struct, when

from cinetally.functions.clock import (
    MINUTE,
    parse_time,
    add_micros,
    time_bucket_start,
    utc_hour,
)
from cinetally.serving.tables import ServingTable


def aggregate_table(events: DataFrame, table: ServingTable) -> DataFrame:
    """Aggregate events for one batch table. Its filter and column projection are pushed down to the scan."""
    measures = [
        expr(measure.sql).alias(column) for column, measure in table.measures.items()
    ]
    return _with_hour(events).filter(table.condition).groupBy(table.key).agg(*measures)


def aggregate_tables(events: DataFrame, tables: Sequence[ServingTable]) -> DataFrame:
    """Aggregate all `tables` in one scan and one shuffle. Use `extract_table_rows` to split the result by table."""
    return aggregate_by_group_key(explode_group_keys(events, tables), tables)


def explode_group_keys(
    events: DataFrame, tables: Sequence[ServingTable], time_col: str | None = None
) -> DataFrame:
    """Explode each event into one row per matching table, with its group key (`address`) and measure inputs.

    Windowed tables require `time_col` and exclude events where that column is null.
    """
    group_keys = [
        when(expr(table.condition), _group_key(table, tables, time_col))
        for table in tables
    ]
    input_cols = {
        name: None
        for table in tables
        for measure in table.measures.values()
        for name in measure.inputs
    }
    exploded = _with_hour(events).select(
        explode(array(*group_keys)).alias("address"), *input_cols
    )
    return exploded.filter(
        col("address.window_end" if time_col else "address").isNotNull()
    )


def aggregate_by_group_key(df: DataFrame, tables: Sequence[ServingTable]) -> DataFrame:
    """Aggregate the output of `explode_group_keys`. With partial aggregation, a hot key shuffles one row per task."""
    measures = {
        measure.name: measure.sql
        for table in tables
        for measure in table.measures.values()
    }
    grouped = df.select("*", "address.*").groupBy(*df.schema["address"].dataType.names)
    return grouped.agg(*[expr(sql).alias(name) for name, sql in measures.items()])


def extract_table_rows(aggregates: DataFrame, table: ServingTable) -> DataFrame:
    """Extract one table's rows from the output of `aggregate_tables`, projected to that table's schema."""
    table_df = aggregates.filter(col("table_number") == _number(table))
    if table.window_minutes:
        table_df = table_df.withColumn(
            "window_start", add_micros("window_end", -table.window_minutes * MINUTE)
        )
    return table_df.select(
        *table.window_columns,
        col(_key_column_name(table)).alias(table.key),
        *[
            col(measure.name).alias(column)
            for column, measure in table.measures.items()
        ],
    )


def _with_hour(events: DataFrame) -> DataFrame:
    return events.withColumn("hour", utc_hour(parse_time(col("event_time"))))


def _key_column_name(table: ServingTable) -> str:
    """Return the name of the grouping column, which is shared by tables with the same key type."""
    return f"{table.key_type.typeName()}_key"


def _number(table: ServingTable) -> int:
    """Return a compact table id for shuffles and saved state, where the table name would dominate the row size."""
    return zlib.crc32(table.name.encode())


def _group_key(
    table: ServingTable, tables: Sequence[ServingTable], time_col: str | None
) -> Column:
    fields = {"table_number": lit(_number(table)).cast("bigint")}
    if time_col:
        window_micros = table.window_minutes * MINUTE
        fields["window_end"] = add_micros(
            time_bucket_start(time_col, window_micros), window_micros
        )
    fields |= {
        _key_column_name(other): lit(None).cast(other.key_type) for other in tables
    }
    fields[_key_column_name(table)] = col(table.key)
    return struct(*[value.alias(name) for name, value in fields.items()])
