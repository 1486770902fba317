"""Helpers for column references and identifier quoting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return a ``Column`` from a column or its name, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote a name read from a file or data, so dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"
