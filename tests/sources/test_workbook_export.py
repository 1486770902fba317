import pytest

from tallyworks.restaurants.ingest import COUNTRY_CODES_EXPORT
from tallyworks.sources.errors import SourceError
from tests.support import assert_same_rows, sheet_xml, collect_tuples, write_workbook

HEADER = ("Country Code", "Country")


def read(spark, source_dir):
    return collect_tuples(COUNTRY_CODES_EXPORT.read(spark, str(source_dir)))


def test_reads_only_first_sheet_of_each_workbook(spark, tmp_path):
    ignored_sheet = sheet_xml([HEADER, (99, "Decoy")])
    write_workbook(
        tmp_path / "a.xlsx",
        sheet_xml([HEADER, (1, " Ünö <&> "), (2, None)]),
        ignored_sheet,
    )
    reordered_column_rows = [
        ("Country", "Note", "Country Code"),
        ("", "x", 3.0),
        (None, None, None),
    ]
    write_workbook(tmp_path / "b.XLSX", sheet_xml(reordered_column_rows), ignored_sheet)
    write_workbook(tmp_path / "header only.xlsx", sheet_xml([HEADER]))
    (tmp_path / "~$a.xlsx").write_text("lock")
    (tmp_path / "readme.txt").write_text("not a workbook")
    assert_same_rows(read(spark, tmp_path), [(1, " Ünö <&> "), (2, None), (3, None)])


def test_reads_shared_strings_rich_text_and_sparse_cells(spark, tmp_path):
    shared_strings_xml = (
        "<si><t>Country Code</t></si><si><t>Country</t></si>"
        "<si><r><t>Two </t></r><r><t>runs_x000D_</t></r><rPh><t>reading aid</t></rPh></si>"
    )
    rows_xml = (
        '<row r="2"><c r="B2" t="s"><v>0</v></c><c r="AA2" t="s"><v>1</v></c></row>'
        '<row r="3"><c r="B3"><v>1</v></c><c r="AA3" t="s"><v>2</v></c></row>'
        '<row r="5"><c r="AA5" t="str"><f>A1</f><v>Formula</v></c></row>'
        '<row r="6"><c r="B6"><v>4</v></c><c r="AA6" t="e"><v>#REF!</v></c></row>'
    )
    write_workbook(tmp_path / "a.xlsx", rows_xml, shared_strings=shared_strings_xml)
    assert read(spark, tmp_path) == [(1, "Two runs\r"), (None, "Formula"), (4, None)]


@pytest.mark.parametrize(
    ("rows", "message"),
    [
        ([("Country Code", "Nation")], "bad.xlsx lacks the columns Country"),
        ([], "bad.xlsx lacks the columns Country Code, Country"),
        (
            [HEADER, (1.5, "Half")],
            "bad.xlsx: '1.5' in column 'Country Code' is not a bigint",
        ),
    ],
)
def test_invalid_sheet_reports_file_name(spark, tmp_path, rows, message):
    write_workbook(tmp_path / "bad.xlsx", sheet_xml(rows))
    with pytest.raises(Exception, match=message):
        read(spark, tmp_path)


# Synthetic file contents, intentionally corrupt.
@pytest.mark.parametrize("content", [b"PK but not a workbook", b""])
def test_corrupt_workbook_reports_file_name(spark, tmp_path, content):
    write_workbook(tmp_path / "good.xlsx", sheet_xml([HEADER, (1, "One")]))
    (tmp_path / "broken.xlsx").write_bytes(content)
    with pytest.raises(Exception, match="broken.xlsx is not a readable workbook"):
        read(spark, tmp_path)


def test_directory_without_workbooks_raises(spark, tmp_path):
    with pytest.raises(SourceError, match="No xlsx workbooks for table country_codes"):
        read(spark, tmp_path)


def test_reads_macro_enabled_workbook(spark, tmp_path):
    write_workbook(tmp_path / "a.xlsm", sheet_xml([HEADER, (1, "One")]))
    assert read(spark, tmp_path) == [(1, "One")]


@pytest.mark.parametrize(
    "name", ["_hidden.xlsx", "old.xls", "more/binary.xlsb", "open.ods"]
)
def test_hidden_or_unsupported_workbook_reports_file_name(spark, tmp_path, name):
    for file in ("good.xlsx", name):
        write_workbook(tmp_path / file, sheet_xml([HEADER, (1, "One")]))
    with pytest.raises(SourceError, match=f"{name} is not a readable workbook"):
        read(spark, tmp_path)
