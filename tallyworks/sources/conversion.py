"""Type inference and casting for the string columns of an export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    lit,
    raise_error,
    regexp_replace,
    when,
)

from tallyworks.functions.columns import quoted

# The column in which readers store each record's source file path.
SOURCE_FILE = "_source_file"

# Converting a wide record can generate a method too large for the JVM to JIT-compile, which then
# runs several times slower. With this limit, which matches the JVM's, Spark splits it instead.
CONVERSION_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Patterns for type inference, narrowest type first. Values with leading zeros or padding stay
# strings, since a numeric cast would lose those; so do integers that overflow a bigint.
_INTEGER_PART_PATTERN = r"-?(0|[1-9]\d{0,17}|[1-8]\d{18})"
_TYPE_PATTERNS = {
    "bigint": r"\A-?(0|[1-9]\d{0,18})\z",
    "double": rf"\A{_INTEGER_PART_PATTERN}(\.\d+)?([eE][+-]?\d+)?\z",
    "date": r"\A\d{4}-\d\d-\d\d\z",
    "timestamp_ntz": r"\A\d{4}-\d\d-\d\d[ T]\d\d:\d\d(:\d\d(\.\d{1,6})?)?\z",
}
_DATA_TYPES = [*_TYPE_PATTERNS, "string"]
_TYPE_PROMOTIONS = {("bigint", "double"), ("date", "timestamp_ntz")}


def convert(text: Column, data_type: str, header: str) -> Column:
    """Cast ``text`` to ``data_type``. An invalid value fails the job, naming file and column."""
    if data_type == "string":
        return text
    failure = when(
        text.isNotNull(),
        raise_record_error(_conversion_error_message(text, data_type, header)),
    )
    return coalesce(*_cast_candidates(text, data_type), failure)


def try_convert(text: Column, data_type: str, header: str) -> tuple[Column, Column]:
    """Return ``text`` cast to ``data_type``, and an error message that is null on success."""
    value = coalesce(*_cast_candidates(text, data_type))
    return value, when(
        text.isNotNull() & value.isNull(),
        _conversion_error_message(text, data_type, header),
    )


def raise_record_error(message: Column) -> Column:
    """Return an expression that fails the job with ``message`` and the record's source file."""
    return raise_error(
        format_string("Malformed record in %s: %s", SOURCE_FILE, message)
    )


def infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer the narrowest type that fits every value of each string column, in a single pass.

    All-null columns are omitted from the result.
    """
    ranks_df = df.select(
        [_narrowest_type_rank(col(quoted(name))).alias(name) for name in columns]
    )
    quoted_names = [quoted(name) for name in columns]
    min_ranks, max_ranks = ranks_df.agg(
        array(*map(F.min, quoted_names)), array(*map(F.max, quoted_names))
    ).first()
    return {
        name: _common_type(_DATA_TYPES[min_rank], _DATA_TYPES[max_rank])
        for name, min_rank, max_rank in zip(columns, min_ranks, max_ranks)
        if min_rank is not None
    }


def _cast_candidates(text: Column, data_type: str) -> list[Column]:
    candidates = [text.try_cast(data_type)]
    if data_type == "bigint":
        # Spreadsheet and dataframe tools write integers as 85.0.
        candidates.append(regexp_replace(text, r"\.0*\z", "").try_cast(data_type))
    return candidates


def _conversion_error_message(text: Column, data_type: str, header: str) -> Column:
    return format_string(
        "'%s' in column '%s' is not a %s", text, lit(header), lit(data_type)
    )


def _narrowest_type_rank(text: Column) -> Column:
    # Fast path: every pattern starts with a digit or a minus sign, and those sort before ":".
    rank = when(text.isNull(), None).when(text >= ":", _DATA_TYPES.index("string"))
    for index, (data_type, pattern) in enumerate(_TYPE_PATTERNS.items()):
        rank = rank.when(
            text.rlike(pattern) & text.try_cast(data_type).isNotNull(), index
        )
    return rank.otherwise(_DATA_TYPES.index("string"))


def _common_type(narrowest: str, widest: str) -> str:
    return (
        widest
        if narrowest == widest or (narrowest, widest) in _TYPE_PROMOTIONS
        else "string"
    )
