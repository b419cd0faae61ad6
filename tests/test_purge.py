"""Tests for account purging, using synthetic events and malformed lines."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from cinetally.plans import purge
from cinetally.plans.purge import SCHEMAS, RetainedDatasets
from cinetally.serving.store import ServingStore
from cinetally.session import configured
from cinetally.sources import files
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows,
    event,
    make_file_lines,
    make_df,
    make_message,
    table,
)

KEYED_PAYLOADS = [
    (b"7", event(1)),
    (None, event(7)),
    (b"07", event(1)),
    (b"\xff", b"\xfe"),
]
STORED_ROWS = {
    "history": [event(7), event(7), event(1), event(1), event(None)],
    "files": make_file_lines(
        "a.json", [event(7), event(7), event(1), " ", '{"user_id": "7"}']
    ),
    "archive": [
        make_message(offset, payload) | {"msg_key": key}
        for offset, (key, payload) in enumerate(KEYED_PAYLOADS)
    ],
}


@pytest.fixture
def records(spark, settings):
    datasets = RetainedDatasets(spark, settings)
    for name, rows in STORED_ROWS.items():
        datasets.store(name).replace(make_df(spark, rows, SCHEMAS[name]))
    return datasets


def test_interrupted_purge_completes_on_retry_and_is_idempotent(
    spark, records, monkeypatch
):
    accounts_df = table(spark, [[7], [7], [None]], "user_id int")
    original_unlisted = purge._unlisted
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            purge,
            "_unlisted",
            lambda df, ids: (
                1 / 0 if "msg_key" in df.columns else original_unlisted(df, ids)
            ),
        )
        records.purge(accounts_df)
    for _ in range(2):
        assert records.purge(accounts_df) == []
        for name, rows in STORED_ROWS.items():
            assert_rows(records.store(name).read(), [row.values() for row in rows[2:]])
            assert records.store(name).folder.names() == ["version_2"]
    user_stats_df = ServingStore(spark, records.settings).read("batch_user_stats")
    assert_rows(user_stats_df.select("user_id", "total_events"), [(1, 1), (None, 1)])


def test_versions_from_previous_run_are_reported_not_deleted(
    spark, records, monkeypatch, as_if_large
):
    monkeypatch.setattr(files, "_made_in_this_run", set())
    remaining = records.purge(table(spark, [[7]], "user_id int"))
    assert len(remaining) == 3 and all(
        Path(folder).name == "version_1" for folder in remaining
    )
    assert all(
        records.store(name).read().count() == len(rows) - 2
        for name, rows in STORED_ROWS.items()
    )


def test_purge_writes_each_store_once_and_counts_only_account_list(
    spark, records, monkeypatch
):
    accounts_df = table(spark, [[7]], "user_id int")
    write_calls = []
    count_calls = []
    original_write = DataFrameWriter.parquet
    original_count = type(accounts_df).count

    def spy_write(writer, *args, **kwargs):
        write_calls.append(writer._df.columns)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(
        type(accounts_df),
        "count",
        lambda df: count_calls.append(df.columns) or original_count(df),
    )
    records.purge(accounts_df)
    assert [write_calls.count(schema.names) for schema in SCHEMAS.values()] == [
        1,
        1,
        1,
    ] and count_calls == [["user_id"]]


def test_purge_failure_before_commit_keeps_old_rows_until_retry(
    spark, records, monkeypatch
):
    accounts_df = table(spark, [[7]], "user_id int")
    history = records.store("history")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files.Folder, "commit", lambda folder: 1 / 0)
        records.purge(accounts_df)
    assert_rows(history.read(), [row.values() for row in STORED_ROWS["history"]])
    assert records.purge(accounts_df) == [] and history.folder.names() == ["version_3"]
    assert_rows(history.read(), [row.values() for row in STORED_ROWS["history"][2:]])


@pytest.mark.parametrize(
    "options", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"]
)
@pytest.mark.parametrize("ids", [[], [None, 99, 99]], ids=["empty", "unknown"])
def test_purge_without_matching_accounts_leaves_stores_unchanged(
    spark, records, options, ids
):
    with configured(spark, options):
        assert records.purge(table(spark, zip(ids), "user_id int")) == []
    for name, rows in STORED_ROWS.items():
        assert_rows(records.store(name).read(), [row.values() for row in rows])
        assert records.store(name).folder.names() == ["version_1"]


@pytest.mark.parametrize(
    "options", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"]
)
def test_purge_handles_missing_empty_and_fully_purged_stores(spark, settings, options):
    datasets = RetainedDatasets(spark, settings)
    datasets.store("files").replace(make_df(spark, [], SCHEMAS["files"]))
    datasets.store("archive").replace(
        make_df(spark, STORED_ROWS["archive"][:3], SCHEMAS["archive"])
    )
    with configured(spark, options):
        assert datasets.purge(table(spark, [[7], [1]], "user_id int")) == []
    assert [datasets.store(name).folder.names() for name in SCHEMAS] == [
        [],
        ["version_1"],
        ["version_2"],
    ]
    assert all(datasets.store(name).read().isEmpty() for name in SCHEMAS)
