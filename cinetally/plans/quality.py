"""Data quality checks for stored events: line validation, duplicate file detection and daily metrics."""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get_json_object,
    lit,
    struct,
    when,
)

from cinetally.config import Settings, create_scratch_settings
from cinetally.functions.clock import parse_time, utc_date
from cinetally.functions.codec import decode_json, is_blank, is_json_object
from cinetally.functions.events import (
    evaluate_once,
    has,
    has_known_type,
    has_valid_duration,
    has_valid_rating,
    with_event_timestamp,
)
from cinetally.functions.numbers import fingerprint
from cinetally.functions.selections import may_contain
from cinetally.operators.joins import join_lookup
from cinetally.registry import dataset_job
from cinetally.schema import EVENT_COLUMNS
from cinetally.session import with_default_conf
from cinetally.serving.versions import replace_table
from cinetally.sources.dataset import read_history, read_lines
from cinetally.workspace import materialize

logger = logging.getLogger(__name__)


def validate_lines(
    lines: DataFrame, settings: Settings
) -> tuple[DataFrame, dict[str, int]]:
    """Validate each line, write the results, and return them with the line count per `verdict`.

    A single write produces three partitions of `validated_lines`: `status=accepted` has typed events,
    `status=quarantined` has the raw text and failure reason, and `status=blank` has only line positions.
    """
    checks = _line_failure_conditions()
    first_failure = coalesce(
        *[when(failed, name) for name, failed in checks.items()], lit("ok")
    )
    validated = decode_json(lines, col("line_text")).withColumn(
        "verdict", evaluate_once(first_failure)
    )
    verdict = col("verdict")
    is_accepted = verdict == "ok"
    is_quarantined = ~verdict.isin("ok", "blank")
    results = validated.select(
        "file_name",
        "line_no",
        "verdict",
        *[when(is_accepted, col(name)).alias(name) for name in EVENT_COLUMNS],
        when(is_quarantined, col("line_text")).alias("line_text"),
        when(is_accepted, "accepted")
        .when(is_quarantined, "quarantined")
        .otherwise("blank")
        .alias("status"),
    )
    observation = Observation()
    observed = results.observe(
        observation,
        *[count(when(verdict == name, 1)).alias(name) for name in ("ok", *checks)],
    )
    # One concurrent writer per output partition avoids sorting each task's rows by status.
    with with_default_conf(
        lines.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "4"}
    ):
        stored = replace_table(
            observed, settings.table_folder("validated_lines"), "status"
        )
    logger.info("lines per verdict: %s", observation.get)
    return stored, observation.get


def _line_failure_conditions() -> dict[str, Column]:
    """Return the failure condition for each validation rule, in evaluation order."""

    def fails(condition: Column) -> Column:
        return ~coalesce(condition, lit(False))

    # Type mismatches and missing fields both decode to null, so check the raw text to distinguish them.
    def is_present(name: str) -> Column:
        may_have_value = may_contain(col("line_text"), rf'"{name}"\s*:\s*[^\sn]')
        return has(name) | (
            may_have_value & get_json_object("line_text", f"$.{name}").isNotNull()
        )

    return {
        "blank": is_blank(col("line_text")),
        "unreadable": ~has("event_id") & ~is_json_object(col("line_text")),
        "bad_event_id": fails(col("event_id") != ""),
        "bad_user": fails(col("user_id") >= 1),
        "bad_movie": fails(col("movie_id") >= 1),
        "bad_type": fails(has_known_type()),
        "bad_time": parse_time(col("event_time")).isNull(),
        "bad_duration": fails(has_valid_duration()) & is_present("duration"),
        "bad_rating": fails(has_valid_rating()) & is_present("rating"),
    }


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files whose lines and line numbers match an earlier file, reported as `original`."""
    content_hashes = fingerprint("line_no", "line_text")
    files = lines.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        count("*").alias("line_count"),
        *[hash_expr.alias(name) for name, hash_expr in content_hashes.items()],
    )
    files = materialize(files, "file-fingerprints")
    dedup_keys = ["line_count", *content_hashes]
    originals = files.groupBy(*dedup_keys).agg(
        F.min(struct("landed_at", "file_name"))["file_name"].alias("original")
    )
    duplicates = join_lookup(files, originals, dedup_keys).filter(
        col("file_name") != col("original")
    )
    return duplicates.select("file_name", "landed_at", "line_count", "original")


def quality_by_day(events: DataFrame) -> DataFrame:
    """Count rows, exact duplicates, missing IDs and invalid values per event date."""
    checks = {
        "no_event_id": ~has("event_id"),
        "no_user": ~has("user_id"),
        "no_movie": ~has("movie_id"),
        "unknown_type": ~has("event_type") | ~has_known_type(),
        "bad_duration": ~has_valid_duration(),
        "bad_rating": ~has_valid_rating(),
    }
    return (
        with_event_timestamp(events.groupBy(*EVENT_COLUMNS).count())
        .groupBy(utc_date("event_ts").alias("event_date"))
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(col("count") - 1).alias("repeated_rows"),
            *[
                F.sum(when(failed, col("count")).otherwise(0)).alias(name)
                for name, failed in checks.items()
            ],
        )
    )


@dataset_job
def validate_landed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate landed lines, store valid events, quarantine invalid lines, and return each line's verdict."""
    validated, _ = validate_lines(
        read_lines(spark, data_dir), create_scratch_settings(spark)
    )
    return validated.select("file_name", "line_no", "verdict")


@dataset_job
def repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files re-uploaded under a different name, whose events the batch job double-counts."""
    return find_duplicate_files(read_lines(spark, data_dir))


@dataset_job
def daily_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of duplicates, missing IDs, unknown types and out-of-range values in the history."""
    return quality_by_day(read_history(spark, data_dir))
