"""Read CSV exports by header name, preserving values as written and rejecting malformed input.

Every file is parsed and validated the same way, regardless of its size and of whether it is read
in batch or streaming mode. A record is valid if:

- each field is either fully quoted, with embedded quotes doubled, or contains no quotes;
- it has as many fields as the header, and spans at most 100,000 lines;
- it is valid in the export's encoding, and each value is valid for its column's type.

Records may end in any mix of LF and CRLF. Blank lines and repeated header rows are skipped.
"""

from __future__ import annotations

import codecs
import csv
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    decode,
    from_csv,
    inline,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    when,
)

from tallyworks.functions.columns import quoted
from tallyworks.session import materialize
from tallyworks.sources import csv_lines, files
from tallyworks.sources.conversion import (
    SOURCE_FILE,
    convert,
    infer_types,
    raise_record_error,
    try_convert,
)
from tallyworks.sources.errors import SourceError
from tallyworks.sources.tables import Table

LATIN_1 = "ISO-8859-1"

# The strings that spreadsheet and dataframe tools write for a missing value.
MISSING_VALUE_TEXTS = ("NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

# The column that holds a record's validation error. It is null for valid records.
ERROR_COLUMN = "_fault"

_QUOTE_OPTIONS = {
    "escape": '"',
    # This defaults to the NUL character, which the parser would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
}

_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",\n]*+)'
_VALID_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


@dataclass(frozen=True)
class CsvExport:
    """The layout of a table's CSV files, which follow RFC 4180 and have a header row.

    Attributes:
        table: The columns required in every file, with their types.
        headers: Maps column names to CSV headers, where the two differ.
        encoding: The character encoding of the files.
        missing_values: Strings to read as null, in addition to the empty field.
        dropped: Columns that must be present in the files but must not be loaded. Their absence
            is an error, because it suggests that they have been renamed.
        keep_extra: Also keep undeclared columns, inferring their types. If there are any, this
            costs an extra pass over the files, or a checkpoint in the shared directory for
            files with multiline records.
        infer: Like ``keep_extra``, but also infer the types of the declared columns.
    """

    table: Table
    headers: Mapping[str, str] = field(default_factory=dict)
    encoding: str = "UTF-8"
    missing_values: Sequence[str] = ()
    dropped: Sequence[str] = ()
    keep_extra: bool = False
    infer: bool = False

    def header(self, column: str) -> str:
        """Return the CSV header for ``column``."""
        return self.headers.get(column, column)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the records from a file, directory or glob. Column order may differ between files.

        Missing files and columns raise immediately; a malformed record fails the job that reads it.
        """
        if paths := files.list_files(spark, path):
            return self.read_files(spark, paths)
        raise SourceError(f"No files for table {self.table.name} at {path}")

    def read_files(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        """Like :meth:`read`, for one or more paths normalized by ``files.normalize_path``."""
        file_groups, file_errors = self._outlines(spark, paths)
        if file_errors:
            raise SourceError(" ".join(min(file_errors.items())))
        records_df = self._records(spark, file_groups)
        records_df = records_df.filter(
            when(isnull(ERROR_COLUMN), True).otherwise(
                raise_record_error(col(ERROR_COLUMN))
            )
        )
        return records_df.select(
            [
                convert(*spec).alias(name)
                for name, spec in self._columns(records_df).items()
            ]
        )

    def inspect_files(
        self, spark: SparkSession, paths: Sequence[str]
    ) -> tuple[DataFrame, dict[str, str]]:
        """Like :meth:`read_files`, but report validation errors instead of failing.

        Returns the records, each with its source file and ``ERROR_COLUMN``, and the error for
        each file that could not be read at all.
        """
        file_groups, file_errors = self._outlines(spark, paths)
        records_df = self._records(spark, file_groups)
        conversions = {
            name: try_convert(*spec) for name, spec in self._columns(records_df).items()
        }
        values = (value.alias(name) for name, (value, _) in conversions.items())
        first_error = coalesce(
            ERROR_COLUMN, *(error for _, error in conversions.values())
        )
        return (
            records_df.select(*values, SOURCE_FILE, first_error.alias(ERROR_COLUMN)),
            file_errors,
        )

    def _outlines(
        self, spark: SparkSession, paths: Sequence[str]
    ) -> tuple[list[Row], dict[str, str]]:
        """Return the readable files grouped by layout, and the error for each rejected file."""
        file_errors, valid_groups = dict.fromkeys(paths, "is empty"), []
        file_groups = csv_lines.outline_files(spark, paths).collect()
        for group in sorted(file_groups, key=lambda group: min(group.files)):
            error = self._file_fault(group)
            file_errors |= dict.fromkeys(map(files.normalize_path, group.files), error)
            if not error:
                valid_groups.append(group)
        return valid_groups, {
            path: error for path, error in file_errors.items() if error
        }

    def _records(self, spark: SparkSession, file_groups: Sequence[Row]) -> DataFrame:
        """Read the selected fields as strings, with one scan per file group."""
        dfs = []
        for group in file_groups:
            paths = sorted(map(files.normalize_path, group.files))
            records_df = csv_lines.read_records(spark, paths, group.has_line_breaks)
            fields_df = self._fields(group.header, records_df)
            if group.has_line_breaks and self._untyped(fields_df):
                # Avoid repeating the multiline merge shuffle for type inference and conversion.
                fields_df = materialize(fields_df)
            dfs.append(fields_df)
        if not dfs:
            placeholders = dict.fromkeys(
                [*self.table.columns, SOURCE_FILE, ERROR_COLUMN], lit("")
            )
            dfs.append(spark.range(0).select().withColumns(placeholders))
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)

    def _headers(self, line: bytes) -> list[str]:
        return next(csv.reader([line.decode(self.encoding, errors="replace")]))

    def _file_fault(self, file_group: Row) -> str | None:
        if (
            b"\r" in file_group.header
            or len(file_group.header) == csv_lines.MAX_HEADER_BYTES
        ):
            return "does not begin with a header row that ends in LF or CRLF"
        headers = self._headers(file_group.header)
        required = map(self.header, [*self.table.columns, *self.dropped])
        if missing := [header for header in required if header not in headers]:
            return f"lacks the columns {', '.join(missing)}"
        counts = Counter(header.lower() for header in headers if header)
        if duplicates := [header for header, count in counts.items() if count > 1]:
            return f"repeats the columns {', '.join(duplicates)}"
        return "has a quote that is never closed" if file_group.is_cut_off else None

    def _fields(self, header_line: bytes, records_df: DataFrame) -> DataFrame:
        """Parse the selected fields into named string columns, with missing values as null."""
        headers = self._headers(header_line)
        record = col("record")
        text = col("text")
        is_utf8 = codecs.lookup(self.encoding).name == "utf-8"
        decoded = record.cast("string") if is_utf8 else decode(record, self.encoding)
        schema = "".join(f"field{index} string, " for index in range(len(headers)))
        parsed = from_csv(text, f"{schema}_corrupt_record string", _QUOTE_OPTIONS)
        has_invalid_quotes = text.contains('"') & ~text.rlike(_VALID_RECORD_PATTERN)
        error = (
            when(~is_valid_utf8(text), "it is not valid UTF-8")
            .when(has_invalid_quotes, "a quote is out of place")
            .when(
                isnotnull("_corrupt_record"), f"it does not have {len(headers)} fields"
            )
        )

        selected_columns = list(self.table.columns)
        if self.keep_extra or self.infer:
            header_to_column = {header: name for name, header in self.headers.items()}
            file_columns = (
                header_to_column.get(header, header) for header in headers if header
            )
            selected_columns = [
                name for name in file_columns if name not in self.dropped
            ]
        fields = [
            col(f"field{headers.index(self.header(name))}") for name in selected_columns
        ]
        if self.missing_values:
            null_markers = lit(list(self.missing_values))
            fields = [
                when(~array_contains(null_markers, value), value) for value in fields
            ]
        return (
            records_df.filter(~record.isin(b"", header_line))
            .withColumn("text", decoded)
            # Use a generator so each record is parsed once, not once per field reference.
            .select(inline(array(parsed)), text, SOURCE_FILE)
            .select(*fields, SOURCE_FILE, error)
            .toDF(*selected_columns, SOURCE_FILE, ERROR_COLUMN)
        )

    def _untyped(self, records_df: DataFrame) -> list[str]:
        """Return the columns whose types must be inferred."""
        return [
            name
            for name in _data_columns(records_df)
            if self.infer or name not in self.table.columns
        ]

    def _columns(self, records_df: DataFrame) -> dict[str, tuple[Column, str, str]]:
        """Map each column name to its string column, target type and CSV header."""
        names = _data_columns(records_df)
        columns_to_infer = self._untyped(records_df)
        data_types = {
            **self.table.columns,
            **(infer_types(records_df, columns_to_infer) if columns_to_infer else {}),
        }
        return {
            name: (col(quoted(name)), data_types.get(name, "string"), self.header(name))
            for name in names
        }


def _data_columns(records_df: DataFrame) -> list[str]:
    """Return the column names, excluding the source file and error metadata columns."""
    return [
        name for name in records_df.columns if name not in (SOURCE_FILE, ERROR_COLUMN)
    ]
