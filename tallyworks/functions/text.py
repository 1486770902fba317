"""Parsing of lists, category paths and numbers from string columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, lit, ltrim, substring_index, trim, when

from tallyworks.functions.columns import ColumnOrName, as_column

# Whitespace found around labels: the space and the no-break space.
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
SPACE_CHARS = " " + NO_BREAK_SPACE

# A category path looks like ["Home >> Kitchen >> Kettles"].
PATH_WRAPPER_CHARS = '["]'
PATH_SEPARATOR = ">>"

DECIMAL_NUMBER_PATTERN = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"


def trim_spaces(text: ColumnOrName) -> Column:
    """Strip spaces and no-break spaces from both ends."""
    # Trimming a set of characters is much slower than trimming spaces, and is rarely needed.
    has_no_break_space = as_column(text).contains(NO_BREAK_SPACE)
    return when(has_no_break_space, btrim(text, lit(SPACE_CHARS))).otherwise(trim(text))


def top_category(path: ColumnOrName) -> Column:
    """Extract the first level of a category path, or the whole path if it has only one level."""
    path = as_column(path)
    wrapper_chars = lit(PATH_WRAPPER_CHARS)
    # Split before trimming to avoid scanning the deeper levels, which make up most of the string.
    first_level = ltrim(substring_index(path, PATH_SEPARATOR, 1), wrapper_chars)
    return trim_spaces(
        when(path.contains(PATH_SEPARATOR), first_level).otherwise(
            btrim(path, wrapper_chars)
        )
    )


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number as a double, returning null for any other input.

    A plain cast would also accept ``NaN``, ``Infinity`` and ``4d``, and is slow on invalid input.
    """
    text = as_column(text)
    number = text.try_cast("double")
    return when(text.rlike(DECIMAL_NUMBER_PATTERN) & (F.abs(number) < math.inf), number)
