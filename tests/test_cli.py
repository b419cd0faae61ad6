import signal
from pathlib import Path

import pytest
from pyspark.sql.streaming import StreamingQuery

from cinetally import cli
from cinetally.jobs import BATCH_JOBS, STREAM_JOBS
from cinetally.registry import dataset_jobs
from tests.support import assert_rows, event, make_file_lines, write_dataset

CONFIG_PATH = str(Path(__file__).parents[1] / "examples" / "local.toml")


@pytest.fixture(autouse=True)
def installation(spark, monkeypatch, tmp_path):
    monkeypatch.setenv("CINETALLY_HOME", str(tmp_path / "home"))
    monkeypatch.setattr(cli, "build_session", lambda name, options: spark)


@pytest.mark.parametrize(
    ("kind", "jobs"),
    [("run", dataset_jobs()), ("batch", BATCH_JOBS), ("stream", STREAM_JOBS)],
)
def test_list_prints_description_for_every_job(capsys, kind, jobs):
    cli.main(["list", kind])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == jobs.keys() and all(
        text.endswith(".") for text in descriptions.values()
    )


def test_backfill_adds_late_file_to_daily_views_after_merge(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path / "data",
        [event(), event()],
        make_file_lines("late.json", [event(event_id="late")]),
    )
    for command in (
        ["land", data_dir],
        ["batch", "merge", "snapshot", "daily-views"],
        ["setup", "--deliver", data_dir],
        ["batch", "backfill"],
    ):
        assert cli.main([*command, "--config", CONFIG_PATH]) == 0
    daily_views_df = spark.read.parquet(
        str(tmp_path / "home" / "tables" / "daily_views")
    )
    assert_rows(daily_views_df.select("view_count", "late_views"), [(2, 1)])


def test_sigint_stops_all_streaming_queries(spark, monkeypatch, caplog):
    active_queries = []

    def interrupt(query, timeout):
        active_queries.extend(spark.streams.active)
        signal.raise_signal(signal.SIGINT)

    monkeypatch.setattr(StreamingQuery, "awaitTermination", interrupt)
    assert cli.main(["stream", "windows", "archive", "--config", CONFIG_PATH]) == 0
    assert (
        len(active_queries) == 2
        and not spark.streams.active
        and "interrupted" in caplog.text
    )


def test_run_passes_options_to_the_job(tmp_path, capsys):
    cli.main(
        [
            "run",
            "daily_active_users",
            write_dataset(tmp_path, [event()]),
            "period=2025-03-10..2025-03-11",
        ]
    )
    assert capsys.readouterr().out.count("2025-03-") == 2


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["run", "reconcile_layers", "data", "day=soon"], "soon"),
        (["batch", "--config", "absent.toml"], "absent.toml"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert complaint in capsys.readouterr().err
