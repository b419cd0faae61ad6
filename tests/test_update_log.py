import threading
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cinetally.serving import update_log
from cinetally.serving.update_log import UpdateLog, await_compactions
from cinetally.session import configured
from cinetally.sources import files
from tests.support import assert_rows, table

COLUMNS = "key int, value string"


@pytest.fixture
def log(spark, tmp_path):
    return UpdateLog(spark, str(tmp_path / "log"), StructType.fromDDL(COLUMNS), ["key"])


def write(log, batch_id, *rows):
    """Write a batch to the log, treating (key, value) rows as upserts and key-only rows as tombstones."""
    changes = [(*row, False) if len(row) == 2 else (*row, None, True) for row in rows]
    log.write(table(log.spark, changes, f"{COLUMNS}, deleted boolean"), batch_id)


def keys(log, *values):
    return table(log.spark, [[value] for value in values], "key int")


def get_input_folders(rows):
    return {Path(path).parent.name for path in rows.inputFiles()}


def test_later_batches_insert_update_and_delete(log):
    assert_rows(log.read(), [])
    write(log, 0, (1, "a"), (2, "b"), (None, "c"), (4, "d"))
    write(log, 1, (1, None), (2,), (None, "C"), (3, "new"))
    assert_rows(log.read(), [(1, None), (None, "C"), (3, "new"), (4, "d")])
    keys_df = keys(log, None, 2, 4, 4)
    assert_rows(
        log.read_touched(keys(log, None, 1, 2, 3, 4), before=1),
        [(1, "a"), (2, "b"), (None, "c"), (4, "d")],
    )
    assert_rows(log.read_touched(keys_df, before=2), [(None, "C"), (4, "d")])
    assert_rows(log.read_touched(keys_df, before=2, within=col("key") > 1), [(4, "d")])


def test_batch_replay_is_idempotent(log):
    write(log, 0, (1, "a"))
    for _ in range(2):
        write(log, 1, (1, "b"))
    assert_rows(log.read_versions(), [(1, "b", 1, 2)])


def test_rejects_stale_batch_id_after_checkpoint_loss(log):
    write(log, 0, (1, "a"))
    write(log, 1, (1, "b"))
    with pytest.raises(ValueError, match="progress"):
        write(log, 0, (1, "c"))


def test_uncommitted_batches_and_compactions_are_not_visible(log):
    write(log, 0, (1, "a"), (2, "b"))
    write(log, 1, (1, "c"))
    for name in ("updates_2_2", "compacted_0_1"):
        uncommitted_df = table(
            log.spark, [(1, "half", 2, 1, False)], log.stored_schema.toDDL()
        )
        writer = uncommitted_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.parquet(f"{log.folder.uri}/{name}")
    assert log.last_batch() == 1
    assert_rows(log.read(), [(1, "c"), (2, "b")])


def test_batches_are_visible_when_session_disables_success_markers(log):
    with configured(
        log.spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        write(log, 0, (1, "a"))
    assert_rows(log.read(), [(1, "a")])


def test_compaction_shrinks_loaded_log_without_affecting_readers(log):
    updates = [(1, "a", 10), (1, "c", 30), (1, "b", 20), (None, "x", 20)]
    log.load(table(log.spark, updates, f"{COLUMNS}, batch_id bigint"))
    pre_compaction_df = log.read_versions()
    log.compact()
    assert get_input_folders(log.read()) == {"compacted_10_30"}
    assert log.spark.read.parquet(f"{log.folder.uri}/compacted_10_30").count() == 2
    for df in (pre_compaction_df, log.read_versions()):
        assert_rows(df, [(1, "c", 30, 3), (None, "x", 20, 1)])
    UpdateLog(log.spark, log.folder.uri, log.schema, log.keys).retire(
        grace=timedelta(0)
    )
    assert log.folder.names() == ["compacted_10_30"]


def test_full_compaction_drops_tombstones(log):
    write(log, 0, (1, "a"), (2, "b"))
    write(log, 1, (2,))
    log.compact()
    assert_rows(log.spark.read.parquet(*log.read().inputFiles()).select("key"), [[1]])


def test_log_auto_compacts_and_deletes_only_folders_from_current_run(log, monkeypatch):
    monkeypatch.setattr(update_log, "FOLDERS_PER_COMPACTION", 2)
    write(log, 0, (0, "first"), (9, "removed later"))
    monkeypatch.setattr(files, "_made_in_this_run", set())
    for batch_id in range(1, 7):
        write(log, batch_id, (9,) if batch_id == 5 else (1, str(batch_id)))
    await_compactions()

    assert "updates_1_1" in log.folder.names()
    log.retire(grace=timedelta(0))
    active_folders = {"compacted_0_3", "compacted_4_5", "updates_6_6"}
    assert get_input_folders(log.read()) == active_folders and set(
        log.folder.names()
    ) == {"updates_0_0", *active_folders}
    assert [Path(folder.uri).name for folder in log.superseded(timedelta(0))] == [
        "updates_0_0"
    ]
    assert_rows(log.read(), [(0, "first"), (1, "6")])
    assert_rows(
        log.read_touched(keys(log, 0, 1, 9), before=6), [(0, "first"), (1, "4")]
    )


def test_compaction_does_not_block_writes(log, monkeypatch):
    monkeypatch.setattr(update_log, "FOLDERS_PER_COMPACTION", 2)
    resume_compaction = threading.Event()
    original_rewrite = log._rewrite
    monkeypatch.setattr(
        log,
        "_rewrite",
        lambda *args: resume_compaction.wait(60) and original_rewrite(*args),
    )
    for batch_id in range(4):
        write(log, batch_id, (1, str(batch_id)))
    assert len(get_input_folders(log.read())) == 4
    resume_compaction.set()
    await_compactions()
    assert get_input_folders(log.read()) == {
        "compacted_0_1",
        "updates_2_2",
        "updates_3_3",
    }


def test_additive_table_sums_batches_and_counts_replayed_batch_once(spark, tmp_path):
    log = UpdateLog(
        spark,
        str(tmp_path),
        StructType.fromDDL("key int, total bigint"),
        ["key"],
        additive=True,
    )
    for batch_id, total in ((0, 1), (1, 10), (1, 10)):
        log.write(table(spark, [(None, total)], "key int, total bigint"), batch_id)
    assert_rows(log.read(), [(None, 11)])
    log.compact()
    assert_rows(log.read(), [(None, 11)])
