"""Error handling for missing or invalid source data."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# Matches task errors caused by a type mismatch, a malformed CSV file or an invalid workbook.
_TASK_ERROR_PATTERN = re.compile(
    r"(?:\[USER_RAISED_EXCEPTION\]|\[FAILED_READ_FILE[.\w]*\]|WorkbookError:) (.*?)( *SQLSTATE|$)",
    re.MULTILINE,
)


class SourceError(Exception):
    """A file, directory, table or column is missing or invalid. The message identifies it."""


@contextmanager
def translate_source_errors() -> Iterator[None]:
    """Re-raise a job failure caused by bad input as a :class:`SourceError` with a short message."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if match := _TASK_ERROR_PATTERN.search(str(error)):
            raise SourceError(match[1]) from error
        raise
