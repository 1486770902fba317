import gzip
import itertools
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyworks.sources import csv_lines
from tallyworks.sources.csv_export import LATIN_1, MISSING_VALUE_TEXTS, CsvExport
from tallyworks.sources.errors import SourceError, translate_source_errors
from tallyworks.sources.tables import Table
from tests.support import (
    NO_COALESCE_SETTINGS,
    assert_same_rows,
    temporary_settings,
    collect_tuples,
    values,
    write_csv,
)

NOTES_EXPORT = CsvExport(Table("notes", {"id": "bigint", "note": "string"}))


@pytest.fixture
def small_splits(spark):
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        yield


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    ("extras", "encoding"),
    [
        ("\N{GRINNING FACE}\n", "UTF-8"),
        ("\N{GRINNING FACE}", "UTF-8"),
        ("\x85\n", LATIN_1),
        ("\x85", LATIN_1),
    ],
    ids=[
        "with line breaks",
        "without",
        "with line breaks in Latin-1",
        "without in Latin-1",
    ],
)
def test_special_character_combinations_round_trip(
    spark, small_splits, tmp_path, line_end, extras, encoding
):
    characters = ["", *' ,"\\\r\t#\0é', *extras]
    strings = ["".join(chars) for chars in itertools.product(characters, repeat=4)]
    pairs = list(zip(strings, reversed(strings)))
    write_csv(tmp_path / "pairs.csv", [("a", "b"), *pairs], encoding, line_end)
    table = Table("pairs", {"a": "string", "b": "string"})
    export = CsvExport(table, encoding=encoding)
    rows = collect_tuples(export.read(spark, str(tmp_path)))
    assert_same_rows(rows, [(a or None, b or None) for a, b in pairs])


def test_reads_multiline_field_spanning_many_splits(spark, small_splits, tmp_path):
    note = "".join(f'line {n}, with "quotes"\n' for n in range(10_000))
    write_csv(tmp_path / "long.csv", [("id", "note"), (1, note)])
    assert collect_tuples(NOTES_EXPORT.read(spark, str(tmp_path))) == [(1, note)]


@pytest.mark.parametrize(
    "most", [3, 9_000], ids=["in one split", "over several splits"]
)
def test_rejects_record_over_line_limit_without_fully_reassembling_it(
    spark, small_splits, tmp_path, monkeypatch, most
):
    def make_note(num_lines):
        return "\n".join(["a line"] * num_lines)

    monkeypatch.setattr(csv_lines, "MOST_RECORD_LINES", most)
    for name, num_lines in {
        "fits": most,
        "over": most + 1,
        "far_over": 5 * most,
    }.items():
        write_csv(
            tmp_path / f"{name}.csv",
            [("id", "note"), (1, make_note(most)), (2, make_note(num_lines))],
        )
    df = NOTES_EXPORT.read(spark, f"{tmp_path}/fits.csv")
    assert sorted(collect_tuples(df)) == [(1, make_note(most)), (2, make_note(most))]
    with pytest.raises(SourceError, match="over.csv"), translate_source_errors():
        NOTES_EXPORT.read(spark, f"{tmp_path}/over.csv").collect()
    records = values(
        csv_lines.read_records(spark, [f"{tmp_path}/far_over.csv"], True), "record"
    )
    assert max(record.count(b"\n") for record in records) == most - 1


def test_resolves_columns_from_each_file_header(spark, tmp_path):
    write_csv(tmp_path / "plain.csv", [("id", "note"), (1, "a")])
    write_csv(
        tmp_path / "odd name [1] 100%.csv",
        [("", "note", "a.b", "id"), (0, "b", "x", 2)],
    )
    write_csv(tmp_path / "marked.csv", [("id", "note"), (3, "c")], "utf-8-sig", "\r\n")
    write_csv(tmp_path / "day=2" / "header only.csv", [("note", "id")])
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b'"note","id"\nd,4\n'))
    (tmp_path / "_SUCCESS").touch()
    assert sorted(collect_tuples(NOTES_EXPORT.read(spark, str(tmp_path)))) == list(
        enumerate("abcd", 1)
    )
    assert sorted(values(NOTES_EXPORT.read(spark, f"{tmp_path}/p*"), "id")) == [1, 4]


def test_decodes_latin_1_and_reads_missing_value_markers_as_null(spark, tmp_path):
    (tmp_path / "old.csv").write_bytes(
        b'N\xba,Note\n1,caf\xe9 \x96 bar\nNA,N/A\n3,""\n4, NA\n5.0,na\n'
    )
    export = replace(
        NOTES_EXPORT,
        headers={"id": "Nº", "note": "Note"},
        encoding=LATIN_1,
        missing_values=MISSING_VALUE_TEXTS,
    )
    expected = [(1, "café \x96 bar"), (None, None), (3, None), (4, " NA"), (5, "na")]
    assert collect_tuples(export.read(spark, str(tmp_path))) == expected


def test_only_empty_fields_are_null_by_default(spark, tmp_path):
    (tmp_path / "notes.csv").write_text('id,note\n1,NA\n2,null\n,""\n4," "\n')
    expected = [(1, "NA"), (2, "null"), (None, None), (4, " ")]
    assert collect_tuples(NOTES_EXPORT.read(spark, str(tmp_path))) == expected


@pytest.mark.parametrize("note", ["one line", "two\nlines"])
def test_large_file_is_split_across_partitions(spark, small_splits, tmp_path, note):
    write_csv(
        tmp_path / "big.csv", [("id", "note"), *((n, note) for n in range(20_000))]
    )
    with temporary_settings(spark, NO_COALESCE_SETTINGS):
        df = NOTES_EXPORT.read(spark, str(tmp_path))
        partition_sizes = values(df.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 5_000


def test_schema_inference_is_lossless(spark, tmp_path):
    columns = {
        "id": ("", "", "bigint", None),
        "note": ("NA", "1", "string", "NA"),
        "whole": ("-12", "", "bigint", -12),
        "price.net": ("1", "2.5e1", "double", 1.0),
        "zip code": ("01310", "12345", "string", "01310"),
        "padded": (" 1", "2", "string", " 1"),
        "serial": ("9" * 25, "1", "string", "9" * 25),
        "day": ("2018-02-28", "", "date", date(2018, 2, 28)),
        "no_day": ("2018-02-30", "", "string", "2018-02-30"),
        "moment": (
            "2018-01-02 03:04",
            "2018-01-02",
            "timestamp_ntz",
            datetime(2018, 1, 2, 3, 4),
        ),
        "mixed": ("7", "2018-01-02", "string", "7"),
    }
    first_row, second_row, expected_types, expected_first_row = zip(*columns.values())
    write_csv(tmp_path / "all.csv", [columns, first_row, second_row])
    df = replace(NOTES_EXPORT, infer=True).read(spark, str(tmp_path))
    assert df.dtypes == list(zip(columns, expected_types))
    assert collect_tuples(df)[0] == expected_first_row


def test_keep_extra_adds_undeclared_columns_to_declared_schema(spark, tmp_path):
    write_csv(tmp_path / "a.csv", [("id", "note", "weight", "blank"), (1, 7, 2, "")])
    write_csv(tmp_path / "b.csv", [("zip", "note", "id"), ("01000", 8, 2)])
    df = replace(NOTES_EXPORT, keep_extra=True).read(spark, str(tmp_path))
    assert df.columns == ["id", "note", "weight", "blank", "zip"]
    assert sorted(collect_tuples(df)) == [
        (1, "7", 2, None, None),
        (2, "8", None, None, "01000"),
    ]


def test_multiline_reassembly_scans_file_only_twice(spark, tmp_path, capsys):
    write_csv(
        tmp_path / "notes.csv", [("id", "note"), (1, "two\nlines"), (2, "one line")]
    )
    df = NOTES_EXPORT.read(spark, str(tmp_path))
    assert sorted(collect_tuples(df)) == [(1, "two\nlines"), (2, "one line")]
    df.explain()
    assert (
        capsys.readouterr().out.split("== Initial Plan ==")[0].count("FileScan text")
        == 2
    )


def test_multiline_records_are_reassembled_once_for_inference_and_load(spark, tmp_path):
    # Synthetic data that intentionally includes duplicate and empty records.
    header = ("id", "note", "weight")
    duplicate_row = (1, "two\nlines", 2)
    write_csv(
        tmp_path / "spanning.csv",
        [header, duplicate_row, duplicate_row, (), ("", "", ""), header],
    )
    write_csv(tmp_path / "plain.csv", [header, (1, " ", 0.5)])
    df = replace(NOTES_EXPORT, keep_extra=True).read(spark, str(tmp_path))
    expected = [*[(1, "two\nlines", 2.0)] * 2, (None, None, None), (1, " ", 0.5)]
    assert_same_rows(collect_tuples(df), expected)
    assert [path.rpartition("/")[2] for path in df.inputFiles()] == ["plain.csv"]


# Synthetic records, intentionally malformed.
@pytest.mark.parametrize("record", ["1,a", "1.5,a,3"])
def test_malformed_record_in_multiline_file_with_inference_reports_file_name(
    spark, tmp_path, record
):
    (tmp_path / "broken.csv").write_text(
        f'id,note,weight\n7,"two\nlines",2\n{record}\n'
    )
    with pytest.raises(SourceError, match="broken.csv"), translate_source_errors():
        replace(NOTES_EXPORT, keep_extra=True).read(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("name", ["absent.csv", "*.csv", ""])
def test_missing_files_error_reports_table_and_path(spark, tmp_path, name):
    with pytest.raises(SourceError, match=f"No files for table notes at {tmp_path}"):
        NOTES_EXPORT.read(spark, f"{tmp_path}/{name}")


@pytest.mark.parametrize(
    ("header", "message"),
    [
        ("id,secret", "bad.csv lacks the columns note"),
        ("id,note", "bad.csv lacks the columns secret"),
        ("", "bad.csv is empty"),
        ("id,note,secret\r1,a,b\r", "bad.csv does not begin with a header row"),
        ("id,note,secret,note", "bad.csv repeats the columns note"),
    ],
)
def test_invalid_header_in_any_file_reports_file_name(spark, tmp_path, header, message):
    (tmp_path / "all right.csv").write_text("id,note,secret\n")
    (tmp_path / "bad.csv").write_text(header)
    with pytest.raises(SourceError, match=message):
        replace(NOTES_EXPORT, dropped=["secret"]).read(spark, str(tmp_path))


# Synthetic records, intentionally malformed.
@pytest.mark.parametrize(
    "record", ["1,a", "1,a,b,c", '1,"a"b,c', "1.5,a,b", '1,a,"cut off']
)
@pytest.mark.parametrize(
    "sound",
    ["7,fine,x\n" * 3000, '7,"two\nlines",x\n', '7,"two\nlines",x\n' * 3000],
    ids=["without line breaks", "in one split", "split and rejoined"],
)
def test_malformed_record_fails_read_and_reports_file_name(
    spark, small_splits, tmp_path, record, sound
):
    (tmp_path / "broken.csv").write_text(f"id,note,unused\n{sound}{record}\n")
    with pytest.raises(SourceError, match="broken.csv"), translate_source_errors():
        NOTES_EXPORT.read(spark, str(tmp_path)).collect()
