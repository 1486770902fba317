import itertools
from datetime import date, datetime

import pytest

from tallyworks.functions.dates import (
    calendar_days_between,
    calendar_months_between,
    month_start,
    parse_month_first_date,
)
from tallyworks.functions.text import SPACE_CHARS, parse_number, top_category
from tests.support import frame, temporary_settings, collect_tuples, values


def assert_maps(spark, column_fn, cases):
    df = frame(spark, "text string", [(text,) for text in cases])
    assert dict(zip(cases, values(df, column_fn("text")))) == cases


def test_top_category(spark):
    cases = {
        '["Home >> Kitchen >> Kettles"]': "Home",
        '["Cookware>>Pans"]': "Cookware",
        '["  Shoes\N{NO-BREAK SPACE}>> Boots" ...': "Shoes",
        '["Only a name"]': "Only a name",
        "Unbracketed >> Path": "Unbracketed",
        ' ["Padded >> Path"]': '["Padded',
        '[""]': "",
        None: None,
    }
    assert_maps(spark, top_category, cases)


def test_top_category_matches_python_strip_then_split(spark):
    paths = map("".join, itertools.product(["", "a", " ", '"', "]", ">"], repeat=5))
    cases = {
        path: path.strip('["]').split(">>")[0].strip(SPACE_CHARS) for path in paths
    }
    assert_maps(spark, top_category, cases)


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"4": 4.0, " 4.2 ": 4.2, "-.5": -0.5, "+3.": 3.0, "1E2": 100.0}
    invalid = [
        None,
        "",
        "No rating available",
        "4,5",
        "4 stars",
        "NaN",
        "inf",
        "4d",
        "1e999",
        "4\n",
    ]
    assert_maps(spark, parse_number, valid | dict.fromkeys(invalid))


def test_parse_month_first_date(spark):
    valid = {
        "3/7/2017 9:05": date(2017, 3, 7),
        "03/07/2017 09:5": date(2017, 3, 7),
        "2/29/2016 23:59": date(2016, 2, 29),
    }
    out_of_range = [
        "2/29/2017 1:00",
        "31/12/2017 8:00",
        "1/1/2017 24:00",
        "1/1/0000 1:00",
    ]
    malformed = [
        None,
        "",
        "pending",
        "2018-03-04 09:30",
        "1/1/17 1:00",
        "1/1/2017 1:00\n",
    ]
    assert_maps(
        spark, parse_month_first_date, valid | dict.fromkeys(out_of_range + malformed)
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Pacific/Auckland"])
def test_calendar_differences_count_boundaries_in_any_time_zone(spark, zone):
    timestamps = [(datetime(2016, 12, 31, 23), datetime(2017, 1, 1, 1))]
    with temporary_settings(spark, {"spark.sql.session.timeZone": zone}):
        result_df = frame(spark, "a timestamp_ntz, b timestamp_ntz", timestamps).select(
            calendar_days_between("a", "b"),
            calendar_days_between("b", "a"),
            calendar_months_between("a", "b"),
            month_start("a"),
        )
        assert collect_tuples(result_df) == [(1, -1, 1, date(2016, 12, 1))]
