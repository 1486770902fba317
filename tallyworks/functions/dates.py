"""Date parsing and arithmetic. Values are handled as dates, ignoring the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import datediff, month, regexp_replace, trunc, year

from tallyworks.functions.columns import ColumnOrName, as_column

# month/day/year hour:minute, such as 3/7/2017 9:05. Leading zeros are optional.
_MONTH_FIRST_TIMESTAMP_PATTERN = (
    r"(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (?:[01]?\d|2[0-3]):[0-5]?\d"
)


def parse_month_first_date(text: ColumnOrName) -> Column:
    """The date in a text such as ``3/7/2017 9:05``; null for other forms and impossible values."""
    # Any other format matches the second alternative and becomes "--", which casts to null.
    iso_date = regexp_replace(
        text, rf"(?s)\A(?:{_MONTH_FIRST_TIMESTAMP_PATTERN}\z|.*)", "$3-$1-$2"
    )
    return iso_date.try_cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month as a date."""
    return trunc(as_column(timestamp).cast("date"), "month")


def calendar_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count day boundaries from ``start`` to ``end``, so 23:00 to 01:00 is one day."""
    return datediff(end, start).cast("bigint")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count month boundaries from ``start`` to ``end``, so 31 Dec to 1 Jan is one month."""
    return ((year(end) - year(start)) * 12 + month(end) - month(start)).cast("bigint")
