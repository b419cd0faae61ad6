"""Deployment settings for storage locations, event sources and output sinks."""

import os
import re
import tomllib
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import StrEnum
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from cinetally.serving.database import Database
from cinetally.sources.files import READER_GRACE_PERIOD
from cinetally.sources.topic import FolderTopic, KafkaTopic, Topic
from cinetally.workspace import new_scratch_path

LANDING_PREFIX = "batch/events"


class TimeSemantics(StrEnum):
    """The timestamp used to assign streaming events to windows."""

    EVENT = "event"
    ARRIVAL = "arrival"
    PROCESSING = "processing"


@dataclass(frozen=True)
class StreamSettings:
    """Settings for streaming jobs.

    With `drain`, a job processes all available data and stops instead of triggering every `trigger_seconds`.
    File ingestion reads about `landed_bytes_per_batch` bytes of new files per micro-batch.
    """

    trigger_seconds: int = 10
    drain: bool = False
    clock: TimeSemantics = TimeSemantics.ARRIVAL
    landed_bytes_per_batch: int = READER_GRACE_PERIOD

    def __post_init__(self) -> None:
        object.__setattr__(self, "clock", TimeSemantics(self.clock))


@dataclass(frozen=True)
class ObjectStoreSettings:
    """Connection settings for an S3-compatible store. Without keys, Hadoop's default credential chain applies."""

    endpoint: str
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    secure: bool = True
    path_style: bool = True

    def spark_options(self) -> dict[str, str]:
        options = {
            "impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
            "endpoint": self.endpoint,
            "access.key": self.access_key,
            "secret.key": self.secret_key,
            "connection.ssl.enabled": str(self.secure).lower(),
            "path.style.access": str(self.path_style).lower(),
        }
        return {
            f"spark.hadoop.fs.s3a.{name}": value
            for name, value in options.items()
            if value
        }


@dataclass(frozen=True)
class Settings:
    """Top-level settings for a deployment's jobs. Folders are Hadoop URIs or paths."""

    storage_root: str
    namespace: str = "cinetally"
    landing: str | None = None
    topic: Topic | None = None
    stream: StreamSettings = StreamSettings()
    object_store: ObjectStoreSettings | None = None
    database: Database | None = None
    spark: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", self.namespace):
            raise ValueError(
                f"the namespace {self.namespace!r} is not a plain SQL name"
            )

    @property
    def landing_folder(self) -> str:
        return self.landing or self.folder(LANDING_PREFIX)

    def folder(self, *parts: str) -> str:
        return "/".join([self.storage_root.rstrip("/"), *parts])

    def table_folder(self, table: str) -> str:
        return self.folder("tables", table)

    def progress_folder(self, job: str) -> str:
        return self.folder("progress", job)

    def spark_options(self) -> dict[str, str]:
        s3_options = self.object_store.spark_options() if self.object_store else {}
        return {**s3_options, **self.spark}


def load_settings(path: str | Path) -> Settings:
    """Load settings from a TOML file, expanding `${NAME}` environment variables in values."""
    config = _expand_env_vars(tomllib.loads(Path(path).read_text(encoding="utf-8")))
    section_classes = {
        "topic": FolderTopic if "folder" in config.get("topic", {}) else KafkaTopic,
        "stream": StreamSettings,
        "object_store": ObjectStoreSettings,
        "database": Database,
    }
    try:
        sections = {
            name: cls(**config[name])
            for name, cls in section_classes.items()
            if name in config
        }
        return Settings(**{**config, **sections})
    except TypeError as error:
        raise ValueError(f"{path} has a missing or unknown setting: {error}") from error


def create_scratch_settings(spark: SparkSession, **overrides: Any) -> Settings:
    """Create settings for a temporary run, with a unique namespace and a new root in the shared scratch folder."""
    return Settings(
        new_scratch_path(spark, "run"),
        namespace=f"cinetally_{uuid.uuid4().hex[:12]}",
        **overrides,
    )


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {name: _expand_env_vars(item) for name, item in value.items()}
    if isinstance(value, str):
        return re.sub(r"\$\{(\w+)\}", _resolve_env_var, value)
    return value


def _resolve_env_var(match: re.Match) -> str:
    if match[1] not in os.environ:
        raise ValueError(f"the settings need the environment variable {match[1]}")
    return os.environ[match[1]]
