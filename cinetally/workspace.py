"""Manage intermediate results. Most are written to shared storage so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cinetally.sources.files import Folder

_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a session that runs on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cinetally-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path. An application's paths share a parent directory so they can be expired together."""
    path = f"{shared_root(spark)}/cinetally/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"
    if (tracked_paths := _scoped_scratch_folders.get()) is not None:
        tracked_paths.append(path)
    return path


def materialize(df: DataFrame, prefix: str, *partition_by: str) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back.

    This truncates the lineage, lets several plans reuse the result, and gives the optimizer accurate size statistics.
    Partition columns come last in the result.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` until the context exits. Partitions lost with an executor are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created in this context on exit. Results must be consumed before then."""
    tracked_paths: list[str] = []
    token = _scoped_scratch_folders.set(tracked_paths)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in (Folder(spark, path) for path in tracked_paths):
            folder.file_system.delete(folder.path, True)
