"""Optional row filters."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def apply_optional_filters(
    df: DataFrame,
    *,
    equal: Mapping[str, Any] | None = None,
    at_least: Mapping[str, Any] | None = None,
    at_most: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Keep the rows that meet every ``column: value`` criterion whose value is not ``None``.

    Zero and the empty string are valid filter values. A null fails any criterion on its column.
    """
    for compare, criteria in (
        (operator.eq, equal),
        (operator.ge, at_least),
        (operator.le, at_most),
    ):
        for col_name, value in (criteria or {}).items():
            if value is not None:
                df = df.filter(compare(col(col_name), value))
    return df
