"""Tests that batch loads, streaming ingestion and the quarantine validate files consistently."""

import pytest
from pyspark.errors import StreamingQueryException

from tallyworks.sources.csv_export import CsvExport
from tallyworks.sources.errors import SourceError, translate_source_errors
from tallyworks.sources.tables import Table
from tallyworks.streaming.jobs import IngestOptions, StreamingJob
from tallyworks.streaming.quarantine import (
    read_validation_results,
    start_file_validation,
)
from tallyworks.streaming.store import VersionedTable, read_stream_table
from tests.support import collect_tuples

NOTES_EXPORT = CsvExport(Table("notes", {"id": "bigint", "note": "string"}))

VALID_CSV = b'note,id\na,1\r\n,2\r\n\n"b\r\nc",3\n"d",4'
VALID_ROWS = [(1, "a"), (2, None), (3, "b\r\nc"), (4, "d")]

# Synthetic files, intentionally malformed.
MALFORMED_CSV_CASES = {
    "one_stray_quote": (b'id,note\n1,5" screen\n', "never closed"),
    "two_stray_quotes": (b'id,note\n1,5" screen\n2,7" tablet\n', "out of place"),
    "unclosed_quote": (b'id,note\n2,"cut off\n3,a\n4,b\n', "never closed"),
    "wide": (b"id,note\n1,a\n2,b,c\n", "does not have 2 fields"),
    "mistyped": (b"id,note\n1,a\ntwo,b\n", "is not a bigint"),
    "misencoded": (b"id,note\n1,caf\xe9\n", "not valid UTF-8"),
    "renamed": (b"id,notes\n1,a\n", "lacks the columns note"),
}


@pytest.fixture
def arrivals(tmp_path):
    landing_dir = tmp_path / "arrivals 100%+"
    landing_dir.mkdir()
    return landing_dir


def start(spark, landing_dir, interval=None):
    job = StreamingJob(
        spark,
        str(landing_dir.parent / "stream"),
        IngestOptions(interval=interval, csv=True),
    )
    return job.append(job.arrivals(NOTES_EXPORT, str(landing_dir)))


def collect_streamed_rows(spark, landing_dir):
    return sorted(
        collect_tuples(
            read_stream_table(spark, str(landing_dir.parent / "stream")), "id", "note"
        )
    )


@pytest.mark.parametrize("name", MALFORMED_CSV_CASES)
def test_malformed_file_fails_batch_and_streaming_reads_until_fixed(
    spark, arrivals, name
):
    content, expected_error = MALFORMED_CSV_CASES[name]
    (arrivals / "a first.csv").write_bytes(VALID_CSV)
    (arrivals / f"{name}.csv").write_bytes(content)
    with pytest.raises(
        SourceError, match=f"{name}.csv.*{expected_error}"
    ), translate_source_errors():
        NOTES_EXPORT.read(spark, str(arrivals)).collect()
    with pytest.raises(StreamingQueryException, match=f"{name}.csv.*{expected_error}"):
        start(spark, arrivals).awaitTermination()

    (arrivals / f"{name}.csv").write_bytes(b"id,note\n5,mended\r\n6,\r\n")
    start(spark, arrivals).awaitTermination()
    expected = [*VALID_ROWS, (5, "mended"), (6, None)]
    assert (
        collect_streamed_rows(spark, arrivals)
        == sorted(collect_tuples(NOTES_EXPORT.read(spark, str(arrivals))))
        == expected
    )


def test_stream_starts_on_empty_directory_and_fails_on_malformed_file(spark, arrivals):
    def write_atomically(name, content):
        (arrivals / "_uploading").write_bytes(content)
        (arrivals / "_uploading").rename(arrivals / name)

    query = start(spark, arrivals, "100 milliseconds")
    try:
        write_atomically("first.csv", VALID_CSV)
        query.processAllAvailable()
        write_atomically("second.csv", MALFORMED_CSV_CASES["unclosed_quote"][0])
        with pytest.raises(StreamingQueryException, match="second.csv"):
            query.awaitTermination()
        assert not spark.streams.active
    finally:
        query.stop()
    assert collect_streamed_rows(spark, arrivals) == VALID_ROWS


@pytest.mark.parametrize("files_per_batch", [2, 100])
def test_quarantine_records_each_file_exactly_once_after_crash(
    spark, arrivals, monkeypatch, files_per_batch
):
    for name, (content, _) in {
        **MALFORMED_CSV_CASES,
        "sound": (VALID_CSV, None),
    }.items():
        (arrivals / f"{name}.csv").write_bytes(content)
    location = str(arrivals.parent / "stream")
    original_add = VersionedTable.add

    def add_then_crash(*args):
        original_add(*args)
        monkeypatch.undo()
        raise RuntimeError("simulated crash")

    def run_validation():
        options = IngestOptions(files_per_batch)
        start_file_validation(
            spark, location, options, NOTES_EXPORT, str(arrivals)
        ).awaitTermination()

    monkeypatch.setattr(VersionedTable, "add", add_then_crash)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        run_validation()
    run_validation()

    assert collect_streamed_rows(spark, arrivals) == VALID_ROWS
    validation_results = collect_tuples(read_validation_results(spark, location))
    errors_by_file = {
        path.removeprefix(f"file:{arrivals}/"): error
        for path, error in validation_results
    }
    assert (
        len(validation_results) == len(MALFORMED_CSV_CASES) + 1
        and errors_by_file["sound.csv"] is None
    )
    assert all(
        error in errors_by_file[f"{name}.csv"]
        for name, (_, error) in MALFORMED_CSV_CASES.items()
    )
