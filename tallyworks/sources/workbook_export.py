"""Read a table from the first sheet of every workbook in a directory."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.functions.columns import quoted
from tallyworks.sources import files, workbook_tasks
from tallyworks.sources.conversion import SOURCE_FILE, convert
from tallyworks.sources.errors import SourceError
from tallyworks.sources.tables import Table

cloudpickle.register_pickle_by_value(workbook_tasks)

_SUPPORTED_EXTENSIONS = (".xlsx", ".xlsm", ".xltx", ".xltm")
_UNSUPPORTED_EXTENSIONS = (".xls", ".xlsb", ".xlt", ".ods", ".numbers")


@dataclass(frozen=True)
class WorkbookExport:
    """A table exported as workbooks. ``headers`` maps column names to headers where they differ."""

    table: Table
    headers: Mapping[str, str] = field(default_factory=dict)

    def header(self, column: str) -> str:
        """Return the workbook header for ``column``."""
        return self.headers.get(column, column)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the data rows from a workbook, directory or glob, in parallel across files.

        Empty cells and error cells become null. Workbooks are never skipped: one that is
        unreadable or lacks a required header fails the read with an error naming the file.
        """
        sizes = files.file_sizes(spark, path)
        workbooks = sorted(filter(_is_workbook, sizes))
        if not workbooks:
            raise SourceError(
                f"No xlsx workbooks for table {self.table.name} at {path}"
            )
        for file in workbooks:
            if reason := _get_unreadable_reason(file, sizes[file]):
                raise SourceError(f"{file} is not a readable workbook: {reason}")
        columns = self.table.columns
        raw_df = (
            spark.read.load(
                [files.escape_glob(file) for file in workbooks], format="binaryFile"
            )
            .select("path", "content")
            .mapInPandas(
                partial(
                    workbook_tasks.read_workbooks,
                    [self.header(name) for name in columns],
                ),
                ", ".join(f"{quoted(name)} string" for name in [*columns, SOURCE_FILE]),
            )
        )
        return raw_df.select(
            [
                convert(col(quoted(name)), data_type, self.header(name)).alias(name)
                for name, data_type in columns.items()
            ]
        )


def _is_workbook(path: str) -> bool:
    """Return whether ``path`` is a workbook, excluding ``~$`` lock and ``._`` metadata files."""
    name = path.rpartition("/")[2].lower()
    return name.endswith(
        _SUPPORTED_EXTENSIONS + _UNSUPPORTED_EXTENSIONS
    ) and not name.startswith(("~$", "._"))


def _get_unreadable_reason(path: str, size: int) -> str | None:
    """Return why a workbook is unreadable, or None. Spark silently skips empty and hidden files."""
    name = path.rpartition("/")[2].lower()
    if name.endswith(_UNSUPPORTED_EXTENSIONS):
        return "save it as xlsx"
    if name.startswith(("_", ".")):
        return "give it a name that does not begin with '_' or '.'"
    return None if size else "it is empty"
