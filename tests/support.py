"""Helpers for building test data and comparing results."""

from __future__ import annotations

import csv
import math
import re
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyworks.commerce.tables import SHOP_TABLES
from tallyworks.players.tables import PLAYERS
from tallyworks.pricing.tables import LISTINGS
from tallyworks.restaurants.tables import COUNTRY_CODES, RESTAURANTS
from tallyworks.sources.csv_export import CsvExport
from tallyworks.sources.tables import Table
from tallyworks.supply.tables import SUPPLY_ORDERS

ALL_TABLES = (
    RESTAURANTS,
    COUNTRY_CODES,
    LISTINGS,
    SUPPLY_ORDERS,
    PLAYERS,
    *SHOP_TABLES,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the table's schema. Omitted columns are null."""
    rows = list(rows)
    assert all(row.keys() <= table.columns.keys() for row in rows)
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist(rows, schema)


def make_table_df(
    spark: SparkSession, table: Table, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def make_records(columns: str, *rows: Sequence) -> list[dict]:
    """Convert row tuples to dicts keyed by the space-separated names in ``columns``."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    table = Table("frame", dict(column.split() for column in schema.split(", ")))
    return make_table_df(spark, table, make_records(" ".join(table.columns), *rows))


def collect_tuples(result: DataFrame, *columns: str) -> list[tuple]:
    return [
        tuple(row) for row in (result.select(*columns) if columns else result).collect()
    ]


def values(result: DataFrame, column) -> list:
    return [value for (value,) in result.select(column).collect()]


def read_stored_rows(warehouse: str, table: Table) -> list[dict]:
    return pq.read_table(table.path(warehouse)).to_pylist()


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered=False
):
    """Assert that the rows are equal, allowing a small floating-point tolerance."""

    def sort_key(row):
        return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-9)
        return left == right and type(left) is type(right)

    actual, expected = list(actual), list(expected)
    if not ordered:
        actual = sorted(actual, key=sort_key)
        expected = sorted(expected, key=sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(values_match, got, want)
        ), f"{got} != {want}"


def run_sql(warehouse: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB against the warehouse tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{table.path(warehouse)}'"
            )
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_matches_sql(result: DataFrame, warehouse: str, sql: str) -> None:
    """Assert that ``result`` has the same columns and rows as DuckDB returns for ``sql``.

    Row order is checked only if the statement has a top-level ORDER BY.
    """
    columns, expected = run_sql(warehouse, sql)
    assert result.columns == columns
    assert_same_rows(
        collect_tuples(result), expected, ordered=bool(re.search("(?m)^ORDER BY", sql))
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, changes: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


# Disable AQE coalescing so small inputs span multiple shuffle partitions, as a large table would.
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def write_csv(
    path: Path, rows: Iterable[Sequence], encoding="utf-8", line_end="\n"
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding=encoding, errors="replace", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(rows)


def export_csv(warehouse: str, export: CsvExport, output_dir: Path) -> str:
    """Export a warehouse table as two CSV files in its source format and return their directory."""
    rows = read_stored_rows(warehouse, export.table)
    header = [export.header(name) for name in rows[0]]
    for part in range(2):
        body = [row.values() for row in rows[part::2]]
        write_csv(
            output_dir / export.table.name / f"{part}.csv",
            [header, *body],
            export.encoding,
        )
    return str(output_dir / export.table.name)


def sheet_xml(rows: Iterable[Sequence]) -> str:
    def render_cell(value):
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    return "".join(f"<row>{''.join(map(render_cell, row))}</row>" for row in rows)


def write_workbook(path: Path, *sheets: str, shared_strings: str = "") -> None:
    """Write an XLSX workbook whose sheet files are numbered in reverse of the sheet order."""
    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    sheets_by_id = dict(zip(range(len(sheets), 0, -1), sheets))
    sheet_tags = "".join(
        f'<sheet name="S{n}" sheetId="{n}" r:id="r{n}"/>' for n in sheets_by_id
    )
    rel_tags = "".join(
        f'<Relationship Id="r{n}" Type="{rel_ns}/worksheet" Target="worksheets/sheet{n}.xml"/>'
        for n in sheets_by_id
    )
    rel_tags += (
        f'<Relationship Id="s" Type="{rel_ns}/sharedStrings" Target="/xl/strings.xml"/>'
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(path, "w") as archive:
        workbook = f'<workbook {main_ns} xmlns:r="{rel_ns}"><sheets>{sheet_tags}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook)
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rel_tags}</Relationships>"
        )
        archive.writestr("xl/strings.xml", f"<sst {main_ns}>{shared_strings}</sst>")
        for n, rows in sheets_by_id.items():
            sheet = f"<worksheet {main_ns}><sheetData>{rows}</sheetData></worksheet>"
            archive.writestr(f"xl/worksheets/sheet{n}.xml", sheet)
