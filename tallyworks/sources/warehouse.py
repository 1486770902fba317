"""The warehouse: a directory with one Parquet table per export, parsed once and read many times.

A load marks all its tables as incomplete before writing any, and as loaded only after writing them
all. If a load is interrupted, readers therefore reject the mix of old and new tables until the
load is rerun.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from tallyworks.session import apply_default_settings, run_concurrently
from tallyworks.sources import files
from tallyworks.sources.conversion import CONVERSION_SETTINGS
from tallyworks.sources.csv_export import CsvExport
from tallyworks.sources.errors import SourceError, translate_source_errors
from tallyworks.sources.results import claim_output_dir, replace_result
from tallyworks.sources.tables import (
    STATUS_LOADED,
    STATUS_FOLDER,
    STATUS_INCOMPLETE,
    Table,
)
from tallyworks.sources.workbook_export import WorkbookExport

Export = CsvExport | WorkbookExport


def load_exports(
    spark: SparkSession,
    exports: Iterable[Export],
    sources: Mapping[str, str],
    warehouse: str,
) -> dict[str, DataFrame]:
    """Refresh each table in ``sources``, which maps table names to a file, directory or glob.

    All files and CSV headers are validated before anything is written. Returns the stored tables,
    which are also registered as temporary views under their names.
    """
    exports_by_name = {export.table.name: export for export in exports}
    if unknown := ", ".join(sorted(sources.keys() - exports_by_name.keys())):
        raise SourceError(
            f"Unknown table {unknown}. The choices are: {', '.join(exports_by_name)}."
        )

    def read_export(name: str) -> DataFrame:
        return exports_by_name[name].read(spark, sources[name])

    with apply_default_settings(spark, CONVERSION_SETTINGS), translate_source_errors():
        dfs = run_concurrently(spark, read_export, sources)
        return write_tables(spark, dict(zip(sources, dfs)), warehouse)


def load_export(
    spark: SparkSession, export: Export, path: str, warehouse: str
) -> DataFrame:
    """Refresh a single table from the files at ``path``; see :func:`load_exports`."""
    name = export.table.name
    return load_exports(spark, [export], {name: path}, warehouse)[name]


def write_tables(
    spark: SparkSession, dfs: Mapping[str, DataFrame], warehouse: str
) -> dict[str, DataFrame]:
    """Overwrite each named table with its DataFrame, and register it as a temporary view."""
    tables = [Table(name, dict(df.dtypes)) for name, df in dfs.items()]

    def write_statuses(status: str) -> None:
        paths = [table.status_path(warehouse) for table in tables]
        run_concurrently(
            spark, lambda path: files.write_text(spark, path, status), paths
        )

    def write_table(table: Table) -> None:
        replace_result(dfs[table.name], table.path(warehouse))

    for table in tables:
        claim_output_dir(
            spark, table.path(warehouse), marker=table.status_path(warehouse)
        )
    write_statuses(STATUS_INCOMPLETE)
    run_concurrently(spark, write_table, tables)
    write_statuses(STATUS_LOADED)
    return _register_views(open_tables(spark, tables, warehouse))


def open_tables(
    spark: SparkSession, tables: Sequence[Table], warehouse: str
) -> dict[str, DataFrame]:
    """Read and validate the tables with :meth:`Table.read_whole`, keyed by name. Read-only."""
    dfs = run_concurrently(
        spark, lambda table: table.read_whole(spark, warehouse), tables
    )
    return {table.name: df for table, df in zip(tables, dfs)}


def open_warehouse(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """Read every stored table with all its columns, and register each as a temporary view.

    Works from any session, without the source exports. Raises if nothing has been loaded, or if
    the last load did not finish.
    """
    table_dirs = files.list_matching_names(spark, f"{warehouse}/[A-Za-z]*.parquet")
    status_files = files.list_matching_names(
        spark, f"{warehouse}/{STATUS_FOLDER}/[A-Za-z]*"
    )
    if not (
        names := sorted(
            {name.removesuffix(".parquet") for name in table_dirs + status_files}
        )
    ):
        raise SourceError(
            f"The warehouse {warehouse} has not been loaded; run the load first."
        )
    return _register_views(
        open_tables(spark, [Table(name, {}) for name in names], warehouse)
    )


def query_warehouse(
    spark: SparkSession,
    warehouse: str,
    query: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL ``query`` on the stored tables, binding ``parameters`` to ``:name`` markers.

    Only queries are accepted: statements that write, create or drop are rejected before execution.
    """
    open_warehouse(spark, warehouse)
    try:
        # Spark's grammar only allows a query inside parentheses, which rules out DDL and DML.
        return spark.sql(
            f"({query.rstrip().rstrip(';')}\n)", args=dict(parameters or {})
        )
    except ParseException as error:
        message = error.getMessage().partition("SQLSTATE")[0].strip()
        raise SourceError(
            f"The warehouse is read-only and takes one query. {message}"
        ) from error


def _register_views(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables
