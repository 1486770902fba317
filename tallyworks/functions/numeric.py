"""Rounding, sums and ratios on doubles that match the results of decimal arithmetic.

None of these functions raises on division by zero or an empty group, regardless of ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    covar_pop,
    isnotnull,
    least,
    lit,
    rint,
    signum,
    stddev_pop,
    try_divide,
    when,
)

from tallyworks.functions.columns import ColumnOrName, as_column

# Tolerance for treating a value just below a half as a tie, in units of the last retained decimal
# place: an absolute term plus a relative term of a few ULPs for large values, capped at a maximum.
_ABSOLUTE_TOLERANCE = 1e-9
_RELATIVE_TOLERANCE = 1e-15
_MAX_TOLERANCE = 0.04

# Every double at or above this magnitude is an integer.
_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52

# Amounts are summed in fixed point with four decimal places.
_FIXED_POINT_SCALE = 1e4

_MIN_RELATIVE_STDDEV = 1e-14


def round_half_away(value: ColumnOrName, places: int) -> Column:
    """Round to ``places`` decimals, with ties rounded away from zero.

    Floating-point error can leave a tie slightly low, such as 49.849999999999994 for 49.85, which
    the built-in ``round`` would round down. To avoid this, a tolerance far smaller than any
    meaningful difference is added to the magnitude first. The result is never negative zero.
    """
    value = as_column(value)
    scale = 10.0**places
    scaled = F.abs(value) * scale
    adjusted = scaled + least(
        scaled * _RELATIVE_TOLERANCE + _ABSOLUTE_TOLERANCE, lit(_MAX_TOLERANCE)
    )
    rounded = signum(value) * rint(adjusted) / scale
    return when(scaled < _INTEGRAL_DOUBLE_THRESHOLD, rounded).otherwise(value) + 0.0


def exact_sum(value: ColumnOrName, times: ColumnOrName | None = None) -> Column:
    """Sum decimal amounts stored as doubles, optionally weighted by ``times``; null if empty.

    A floating-point sum depends on row order, so amounts are summed in fixed point with four
    decimal places. This is exact for totals up to about 9e11 and as accurate as a plain sum beyond
    that. Remainders are summed separately, so no digits are lost and nothing overflows.
    """
    value = as_column(value)
    scaled = rint(value * _FIXED_POINT_SCALE)
    remainder = value - scaled / _FIXED_POINT_SCALE
    if times is not None:
        scaled = scaled * as_column(times)
        remainder = remainder * as_column(times)
    return F.sum(scaled) / _FIXED_POINT_SCALE + F.sum(remainder)


def exact_mean(value: ColumnOrName, counts: ColumnOrName | None = None) -> Column:
    """Return the mean of the non-null amounts using :func:`exact_sum`, or null if there are none.

    For pre-aggregated values, ``counts`` gives the number of amounts in each subtotal.
    """
    return try_divide(
        exact_sum(value), count(value) if counts is None else F.sum(counts)
    )


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(as_column(part) * 100.0, total)


def spread(value: ColumnOrName, where: Column | None = None) -> Column:
    """Return the population standard deviation of rows matching ``where``, or null if constant.

    Merging partial aggregates can give a constant column a tiny nonzero standard deviation from
    rounding error, so a result that is negligible relative to the values is treated as zero.
    """
    stddev = stddev_pop(value if where is None else when(where, as_column(value)))
    return when(stddev > F.max(F.abs(value)) * _MIN_RELATIVE_STDDEV, stddev)


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the Pearson correlation over rows where both values are non-null.

    Returns null for fewer than two such rows or a constant column, where ``corr`` would raise.
    """
    return try_divide(
        covar_pop(x, y), spread(x, isnotnull(y)) * spread(y, isnotnull(x))
    )
