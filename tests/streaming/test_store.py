import pytest
from pyspark.sql.types import StructType

from tallyworks.sources.errors import SourceError
from tallyworks.streaming import store
from tallyworks.streaming.store import VersionedTable, read_stream_table
from tests.support import (
    NO_COALESCE_SETTINGS,
    assert_same_rows,
    frame,
    temporary_settings,
    collect_tuples,
)

SCHEMA = "key string, amount bigint"


def create_versioned_table(spark, directory, keys):
    table = VersionedTable(spark, str(directory))
    table.ensure_created(StructType.fromDDL(SCHEMA), keys)
    return table


@pytest.mark.parametrize("keys", [["key"], []], ids=["upsert", "append"])
def test_small_file_compaction_preserves_rows(spark, tmp_path, monkeypatch, keys):
    monkeypatch.setattr(store, "_MOST_SMALL_FILES", 1)
    table = create_versioned_table(spark, tmp_path, keys)
    added_rows = []
    assert collect_tuples(read_stream_table(spark, str(tmp_path))) == []
    for batch_id, batch_keys in enumerate(
        [["a", None], ["a", "b"], [None, ""], [], ["b"]]
    ):
        rows = [(key, batch_id) for key in batch_keys]
        table.add(frame(spark, SCHEMA, rows), batch_id)
        added_rows += rows
        expected = dict(added_rows).items() if keys else added_rows
        assert_same_rows(
            collect_tuples(read_stream_table(spark, str(tmp_path))), expected
        )
    assert len(table.read().inputFiles()) == 1


def test_upsert_rewrites_only_affected_key_ranges(spark, tmp_path, capsys):
    table = create_versioned_table(spark, tmp_path, ["key"])
    rows = {f"{n:05}": n for n in range(20_000)}
    with temporary_settings(spark, NO_COALESCE_SETTINGS):
        table.add(frame(spark, SCHEMA, [*rows.items(), (None, 0)]), 0)
    files_before = set(table.read().inputFiles())
    changes = {None: -1, "19999": -2, "10000 and a half": -3}
    table.add(frame(spark, SCHEMA, changes.items()), 1)

    files_after = table.read().inputFiles()
    assert (len(files_before), len(files_before - set(files_after))) == (8, 2)
    assert_same_rows(
        collect_tuples(spark.read.parquet(*files_after)), (rows | changes).items()
    )
    table.read().explain()
    assert "Exchange" not in capsys.readouterr().out


def test_append_does_not_compact_large_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "_MOST_SMALL_FILES", 1)
    monkeypatch.setattr(store, "_SMALL_FILE_BYTES", 10_000)
    table = create_versioned_table(spark, tmp_path, [])
    table.add(frame(spark, SCHEMA, [(str(n), n) for n in range(20_000)]).coalesce(1), 0)
    (large_file,) = table.read().inputFiles()
    for batch_id in (1, 2):
        table.add(frame(spark, SCHEMA, [("a", 1)]), batch_id)
    assert (
        large_file in table.read().inputFiles() and len(table.read().inputFiles()) == 2
    )


def test_reads_are_snapshot_isolated(spark, tmp_path):
    table = create_versioned_table(spark, tmp_path, ["key"])
    table.add(frame(spark, SCHEMA, [("a", 1)]), 0)
    snapshot = read_stream_table(spark, str(tmp_path))
    table.replace_all(frame(spark, SCHEMA, [("b", 2)]), 1)
    assert collect_tuples(snapshot) == [("a", 1)]


def test_rejects_checkpoint_out_of_sync_with_table(spark, tmp_path):
    table = create_versioned_table(spark, tmp_path, [])
    table.replace_all(frame(spark, SCHEMA, []), 5)
    assert (table.has_batch(5), table.has_batch(6)) == (True, False)
    for batch_id in (0, 7):
        with pytest.raises(RuntimeError, match="restore both"):
            table.has_batch(batch_id)


def test_concurrent_writers_cannot_publish_same_batch(spark, tmp_path):
    writer_a = create_versioned_table(spark, tmp_path, [])
    writer_b = create_versioned_table(spark, tmp_path, [])
    writer_a.add(frame(spark, SCHEMA, [("a", 1)]), 0)
    with pytest.raises(FileExistsError):
        writer_b.add(frame(spark, SCHEMA, [("b", 2)]), 0)


def test_rejects_existing_location_with_different_schema(spark, tmp_path):
    with pytest.raises(SourceError, match="different stream"):
        create_versioned_table(spark, tmp_path, []).ensure_created(
            StructType.fromDDL("other string")
        )


def test_reading_uninitialized_location_raises(spark, tmp_path):
    with pytest.raises(SourceError, match="No stream has been started"):
        read_stream_table(spark, str(tmp_path))
