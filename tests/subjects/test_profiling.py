import pytest

from tallyworks.profiling import analyses
from tests.support import frame, collect_tuples


@pytest.fixture(scope="module")
def table(spark):
    rows = [(0, "NA", 1), (None, "", 1), (1, " 2.5 ", 1), (0, None, 1)]
    return frame(spark, "a bigint, b string, c bigint", rows).toDF(
        "flag", "Days (real).x", "`c`"
    )


def test_profile_counts_only_nulls_as_missing_and_handles_special_column_names(table):
    with_nulls = [("flag", "bigint", 4, 3, 1), ("Days (real).x", "string", 4, 3, 1)]
    assert collect_tuples(analyses.column_profile(table)) == [
        *with_nulls,
        ("`c`", "bigint", 4, 4, 0),
    ]
    assert (
        collect_tuples(analyses.column_profile(table, only_with_nulls=True))
        == with_nulls
    )
    assert collect_tuples(analyses.table_sizes({"t": table})) == [("t", 4, 2)]


def test_value_share_denominator_includes_nulls_unless_skipped(table):
    assert collect_tuples(analyses.value_share(table, "flag", 0)) == [(2, 4, 0.5)]
    assert collect_tuples(analyses.value_share(table, "flag", 0, skip_nulls=True)) == [
        (2, 3, 2 / 3)
    ]


def test_numeric_coverage_denominator_includes_all_rows(table):
    assert collect_tuples(analyses.numeric_coverage(table, "Days (real).x")) == [
        (1, 4, 0.25)
    ]


def test_value_counts_exclude_nulls(table):
    assert collect_tuples(analyses.value_counts(table, "flag")) == [(0, 2), (1, 1)]
