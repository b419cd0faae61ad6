"""Topic health checks: schema drift, incorrect message keys, offset gaps, outages and ingestion lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    schema_of_variant,
    shiftright,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
)

from cinetally.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    micros_between,
    time_bucket_index,
    time_bucket_start,
)
from cinetally.functions.codec import decode_messages
from cinetally.functions.events import (
    ON_TIME_TOLERANCE,
    evaluate_once,
    has,
    with_event_timestamp,
)
from cinetally.operators.quantiles import exact_percentiles
from cinetally.operators.sequences import with_leads
from cinetally.registry import dataset_job
from cinetally.schema import JSON_SCHEMA
from cinetally.sources.dataset import read_messages
from cinetally.workspace import materialize

# The topic is considered down when no partition receives a message for longer than this.
OUTAGE_GAP_THRESHOLD = 5 * MINUTE

# Offsets are unique within a partition, so each offset bucket holds at most 2**16 messages.
_OFFSET_BUCKET_BITS = 16


def field_usage(messages: DataFrame) -> DataFrame:
    """Profile top-level payload fields by name and JSON type, and flag whether the schema declares each field."""
    payload = try_parse_json(try_validate_utf8(col("msg_value").cast("string")))
    fields = try_variant_get(col("document"), "$", "map<string, variant>")
    sql_type = col("sql_type")
    json_type = (
        when(sql_type.isNull() | (sql_type == "VOID"), "null")
        .when(sql_type == "STRING", "string")
        .when(sql_type == "BOOLEAN", "boolean")
        .when(sql_type.startswith("ARRAY"), "array")
        .when(sql_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )
    return (
        messages.select("broker_ts", evaluate_once(payload).alias("document"))
        .select("broker_ts", explode(fields).alias("field_name", "value"))
        .withColumn("sql_type", schema_of_variant(col("value")))
        .groupBy("field_name", json_type.alias("value_kind"))
        .agg(
            count("*").alias("message_count"),
            F.min("broker_ts").alias("first_seen"),
            F.max("broker_ts").alias("last_seen"),
        )
        .withColumn("declared", col("field_name").isin(*JSON_SCHEMA.names))
    )


def key_usage(messages: DataFrame) -> DataFrame:
    """Count messages per partition, and those that have a `user_id` but a missing or mismatched key.

    The key determines the partition, so these messages can be out of order with the same user's other events.
    """
    is_key_mismatch = col("msg_key") != col("user_id").cast("string").cast("binary")
    return (
        decode_messages(messages)
        .groupBy("msg_partition")
        .agg(
            count("*").alias("message_count"),
            count("user_id").alias("with_user"),
            count_if(has("user_id") & ~has("msg_key")).alias("missing_key"),
            count_if(is_key_mismatch).alias("wrong_key"),
        )
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each partition."""
    offset = col("msg_offset")
    next_offset = col("next_1.msg_offset")
    gaps = with_leads(
        messages.select("msg_partition", "msg_offset", "broker_ts"),
        keys=["msg_partition"],
        order=["msg_offset", "broker_ts"],
        stretch=shiftright(offset, _OFFSET_BUCKET_BITS),
        keep=next_offset - 1 > offset,
    )
    return gaps.select(
        "msg_partition",
        (offset + 1).alias("first_missing"),
        (next_offset - 1).alias("last_missing"),
        (next_offset - offset - 1).alias("missing_count"),
        col("broker_ts").alias("before_ts"),
        col("next_1.broker_ts").alias("after_ts"),
    )


def find_arrival_gaps(
    messages: DataFrame, gap_threshold: int = OUTAGE_GAP_THRESHOLD
) -> DataFrame:
    """Find gaps between consecutive arrivals that exceed `gap_threshold` microseconds.

    Such a gap cannot fit in a time bucket of that size, so only each bucket's first and last arrival are needed.
    """
    buckets = messages.groupBy(
        time_bucket_index("broker_ts", gap_threshold).alias("slot")
    ).agg(
        F.min("broker_ts").alias("first_arrival"),
        F.max("broker_ts").alias("last_arrival"),
    )
    gap_micros = micros_between("last_arrival", "next_1.first_arrival")
    day_bucket = time_bucket_index("first_arrival", DAY)
    return with_leads(
        buckets,
        keys=[],
        order=["first_arrival"],
        stretch=day_bucket,
        keep=gap_micros > gap_threshold,
    ).select(
        col("last_arrival").alias("silent_since"),
        col("next_1.first_arrival").alias("resumed_at"),
        (gap_micros / SECOND).alias("silent_seconds"),
    )


def lag_by_hour(messages: DataFrame) -> DataFrame:
    """Summarize event-to-broker lag in microseconds per arrival hour, with exact percentiles."""
    lags = with_event_timestamp(decode_messages(messages)).select(
        time_bucket_start("broker_ts", HOUR).alias("arrival_hour"),
        micros_between("event_ts", "broker_ts").alias("lag"),
    )
    lags = materialize(lags, "lags")
    lag = col("lag")
    count_exprs = {
        "message_count": count("*"),
        "timed_count": count(lag),
        "early_count": count_if(lag < 0),
        "late_count": count_if(lag > ON_TIME_TOLERANCE),
    }
    counts = lags.groupBy("arrival_hour").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()],
        F.max(lag).alias("max_lag")
    )
    percents = {"p50_lag": 50, "p99_lag": 99}
    percentiles = (
        exact_percentiles(lags, "arrival_hour", "lag", list(percents.values()))
        .groupBy("arrival_hour")
        .agg(
            *[
                F.max(when(col("percent") == percent, lag)).alias(name)
                for name, percent in percents.items()
            ]
        )
    )
    return counts.join(percentiles, "arrival_hour", "left").select(
        "arrival_hour", *count_exprs, *percents, "max_lag"
    )


@dataset_job
def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields to detect schema drift: renamed fields, new fields and type mismatches."""
    return field_usage(read_messages(spark, data_dir))


@dataset_job
def message_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per partition that are not keyed by their user ID and may therefore be out of order."""
    return key_usage(read_messages(spark, data_dir))


@dataset_job
def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing offset ranges per partition so that lost messages can be refetched."""
    return find_offset_gaps(read_messages(spark, data_dir))


@dataset_job
def topic_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals longer than five minutes in which the broker received no messages."""
    return find_arrival_gaps(read_messages(spark, data_dir))


@dataset_job
def ingest_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly ingestion lag to help detect outages and choose a watermark."""
    return lag_by_hour(read_messages(spark, data_dir))
