"""Tests for settings, Spark sessions and the scratch directory. All credentials are dummy values."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from cinetally.config import TimeSemantics, Settings, load_settings
from cinetally.periods import Period
from cinetally.session import with_default_conf
from cinetally.sources.topic import FolderTopic
from cinetally.workspace import materialize, shared_root, temporary_scratch

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"
SECRET_ENV_VARS = (
    "OBJECT_STORE_ACCESS_KEY",
    "OBJECT_STORE_SECRET_KEY",
    "SERVING_PASSWORD",
)


def test_cluster_settings_map_to_connector_options_and_redact_secrets(monkeypatch):
    monkeypatch.setenv("SERVING_USER", "reporter")
    for name in SECRET_ENV_VARS:
        monkeypatch.setenv(name, "made-up-secret")
    settings = load_settings(EXAMPLES_DIR / "cluster.toml")

    assert settings.landing_folder == "s3a://viewing-data/batch/events"
    options = settings.spark_options()
    assert options["spark.hadoop.fs.s3a.endpoint"] == "objects.example.com:9000"
    assert options["spark.hadoop.fs.s3a.secret.key"] == "made-up-secret"
    assert options["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert settings.topic.reader_options() == {
        "kafka.bootstrap.servers": "broker.example.com:9092",
        "subscribe": "viewing-events",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "50000000",
    }
    assert settings.topic.writer_options()["topic"] == "viewing-events"
    assert settings.database.options()["password"] == "made-up-secret"
    assert "made-up-secret" not in repr(settings)


def test_local_settings_use_folder_topic_and_default_trigger(monkeypatch, tmp_path):
    monkeypatch.setenv("CINETALLY_HOME", str(tmp_path))
    settings = load_settings(EXAMPLES_DIR / "local.toml")
    assert settings.topic == FolderTopic(f"{tmp_path}/topic", "earliest")
    assert (settings.stream.clock, settings.stream.trigger_seconds) == (
        TimeSemantics.EVENT,
        10,
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("", "storage_root"),
        ('storage_root = "${CINETALLY_UNSET}"', "CINETALLY_UNSET"),
        ('storage_root = "/x"\nstorage_rot = "/y"', "storage_rot"),
        ('storage_root = "/x"\nnamespace = "a; drop"', "plain SQL name"),
        ('storage_root = "/x"\n[stream]\nclock = "sundial"', "sundial"),
        (
            'storage_root = "/x"\n[topic]\nfolder = "/t"\nstarting_point = "middle"',
            "starting_point",
        ),
    ],
)
def test_invalid_settings_raise_descriptive_error(tmp_path, text, complaint):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(ValueError, match=complaint):
        load_settings(tmp_path / "settings.toml")


def test_landing_folder_can_be_outside_storage_root():
    assert Settings("/data/").landing_folder == "/data/batch/events"
    assert Settings("/data", landing="/drop").landing_folder == "/drop"


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        Period(date(2025, 3, 3), date(2025, 3, 2))


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        shared_root(spark).removeprefix("file:") in path for path in files
    )


def test_temporary_scratch_removes_only_tables_created_in_its_context(spark):
    existing_df = materialize(spark.range(3), "earlier")
    with temporary_scratch(spark):
        scratch_file = Path(
            urlparse(materialize(existing_df, "own").inputFiles()[0]).path
        )
        assert scratch_file.exists()
    assert not scratch_file.parent.exists() and existing_df.count() == 3


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=spark_context
    )
    assert shared_root(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_default_conf_preserves_session_values_and_is_unset_on_exit(spark):
    with with_default_conf(
        spark, {"spark.sql.shuffle.partitions": "99", "spark.cinetally.example": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.cinetally.example") == "on"
    assert spark.conf.get("spark.cinetally.example", None) is None
