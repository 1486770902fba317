"""Helpers for monthly cohorts and month-over-month growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last
from pyspark.sql.window import WindowSpec

from tallyworks.functions.dates import calendar_months_between


def month_window(month_col: str = "month") -> WindowSpec:
    """Return a window ordered by month.

    It is unpartitioned, which is safe because a table with one row per month stays small.
    """
    return Window.orderBy(asc_nulls_last(month_col))


def with_cohort(monthly_df: DataFrame, member_col: str, month_col: str) -> DataFrame:
    """Add each member's first month as ``cohort_month``, and the months since as ``month_index``.

    ``monthly_df`` must have one row per member and month. This bounds each window partition by the
    number of months, even for the most active member.
    """
    first_month = F.min(month_col).over(Window.partitionBy(member_col))
    return monthly_df.withColumn("cohort_month", first_month).withColumn(
        "month_index", calendar_months_between("cohort_month", month_col)
    )
