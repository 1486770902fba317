"""Table definitions: name, schema required by the analyses, and storage location."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, when

from tallyworks.functions.columns import quoted
from tallyworks.sources import files
from tallyworks.sources.errors import SourceError

# The directory for the tables' load status files, and the possible status values.
STATUS_FOLDER = "_status"
STATUS_INCOMPLETE = "unfinished"
STATUS_LOADED = "loaded"

_ARROW_TO_SPARK_TYPES = {
    pa.int64(): "bigint",
    pa.float64(): "double",
    pa.string(): "string",
    pa.timestamp("us"): "timestamp_ntz",
}


def validate_name(name: str) -> str:
    """Validate and return a table or result name, preventing path traversal."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is not a valid name: use letters, digits and underscores."
        )
    return name


@dataclass(frozen=True)
class Table:
    """A table's name, and the Spark SQL type of each of its columns."""

    name: str
    columns: Mapping[str, str]

    def __post_init__(self) -> None:
        validate_name(self.name)

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{quoted(name)} {data_type}" for name, data_type in self.columns.items()
        )

    def path(self, warehouse: str) -> str:
        """Return the table's path in the warehouse directory."""
        return f"{warehouse}/{self.name}.parquet"

    def status_path(self, warehouse: str) -> str:
        """Return the path of the file that records whether the last load finished."""
        return f"{warehouse}/{STATUS_FOLDER}/{self.name}"

    def require_loaded(self, spark: SparkSession, warehouse: str) -> None:
        """Raise :class:`SourceError` if the table is missing or its last load did not finish."""
        status_path = self.status_path(warehouse)
        if (
            files.exists(spark, status_path)
            and files.read_text(spark, status_path) != STATUS_LOADED
        ):
            raise SourceError(
                f"The last load of {self.name} into {warehouse} did not finish; run it again."
            )
        if not files.exists(spark, self.path(warehouse)):
            raise SourceError(
                f"Table {self.name} has not been loaded into {warehouse}; run the load first."
            )

    def read(self, spark: SparkSession, warehouse: str) -> DataFrame:
        """Read only the declared columns of the stored table; see :meth:`read_whole`."""
        self.require_loaded(spark, warehouse)
        stored_schema = files.read_parquet_schema(spark, self.path(warehouse)) or ()
        if self.columns.items() <= {
            (field.name, _ARROW_TO_SPARK_TYPES.get(field.type))
            for field in stored_schema
        }:
            # The stored types match the declared ones, so skip Spark's schema inference job.
            return spark.read.schema(self.schema).parquet(self.path(warehouse))
        return self.read_whole(spark, warehouse).selectExpr(*map(quoted, self.columns))

    def read_whole(self, spark: SparkSession, warehouse: str) -> DataFrame:
        """Read all columns of the stored table, casting declared columns to their declared types.

        Raises if the table has not been loaded, its last load did not finish, or it lacks a
        declared column. A stored value that does not fit its declared type fails the job.
        """
        self.require_loaded(spark, warehouse)
        stored_df = spark.read.parquet(self.path(warehouse))
        stored_types = dict(stored_df.dtypes)
        if missing := [name for name in self.columns if name not in stored_types]:
            raise SourceError(
                f"Table {self.name} lacks the columns {', '.join(missing)}"
            )
        columns_to_cast = [
            name
            for name, data_type in self.columns.items()
            if stored_types[name] != data_type
        ]
        return stored_df.withColumns(
            {name: self._cast(name, stored_types[name]) for name in columns_to_cast}
        )

    def _cast(self, name: str, stored_type: str) -> Column:
        value = col(quoted(name))
        data_type = self.columns[name]
        cast_value = value.try_cast(data_type)
        is_lossless = cast_value.isNotNull()
        if data_type == "bigint" and stored_type != "string":
            is_lossless = cast_value == value
        message = f"Column {name} of table {self.name} holds a value that is not a {data_type}"
        return when(value.isNull() | is_lossless, cast_value).otherwise(
            raise_error(message)
        )
