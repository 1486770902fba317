import math
import random
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyworks.functions.bins import bin_label
from tallyworks.functions.numeric import (
    correlation,
    exact_mean,
    exact_sum,
    percent,
    round_half_away,
)
from tests.support import frame, collect_tuples, values


def round_with_decimal(number: Decimal, places: int) -> float:
    return float(number.quantize(Decimal(10) ** -places, ROUND_HALF_UP))


@pytest.mark.parametrize("offset", [0, 12_345, 987_654_321])
def test_rounding_matches_decimal_arithmetic(spark, offset):
    numbers = [
        sign * (offset + Decimal(n) / 1000) for n in range(2000) for sign in (1, -1)
    ]
    df = frame(spark, "x double", [(float(number),) for number in numbers])
    assert values(df, round_half_away("x", 2)) == [
        round_with_decimal(n, 2) for n in numbers
    ]


def test_rounding_preserves_large_already_rounded_values(spark):
    totals = [4e12, 5e12, -2e13, 12_345_678_901_234.56, 9e13 + 0.5, 1e17 + 16, 1e308]
    df = frame(spark, "x double", [(total,) for total in totals])
    assert values(df, round_half_away("x", 2)) == totals


def test_rounding_handles_ties_despite_float_subtraction_error(spark):
    pairs = [
        (Decimal(full), Decimal(cents) / 100)
        for full in (20, 40)
        for cents in range(4000)
    ]
    df = frame(
        spark, "full double, paid double", [tuple(map(float, pair)) for pair in pairs]
    )
    discount_pct = round_half_away(percent(col("full") - col("paid"), "full"), 1)
    assert values(df, discount_pct) == [
        round_with_decimal((f - p) * 100 / f, 1) for f, p in pairs
    ]


def test_rounding_handles_near_ties_and_avoids_negative_zero(spark):
    df = frame(spark, "x double", [(0.1249999,), (-0.001,), (None,)])
    near_tie, near_zero, missing = values(df, round_half_away("x", 2))
    assert (near_tie, missing) == (0.12, None)
    assert math.copysign(1, near_zero) == 1


@pytest.mark.parametrize("partitions", [1, 7])
def test_currency_sums_are_exact_regardless_of_partitioning(spark, partitions):
    cents = [random.Random(n).randrange(-1000, 10**8) for n in range(5000)]
    df = frame(spark, "x double", [(amount / 100,) for amount in cents]).repartition(
        partitions
    )
    assert collect_tuples(df.agg(exact_sum("x"))) == [(sum(cents) / 100,)]


def test_exact_sum_and_mean_handle_very_small_and_large_values(spark):
    rows = [("fine", 1e-9, 2), ("fine", 3e-9, 1), ("huge", 1e30, 3), ("none", None, 1)]
    grouped = frame(spark, "g string, x double, n bigint", rows).groupBy("g")
    assert sorted(
        collect_tuples(grouped.agg(exact_sum("x", "n"), exact_mean("x")))
    ) == [
        (
            "fine",
            pytest.approx(5e-9, abs=0, rel=1e-12),
            pytest.approx(2e-9, abs=0, rel=1e-12),
        ),
        ("huge", pytest.approx(3e30), pytest.approx(1e30)),
        ("none", None, None),
    ]


def test_percent_is_null_for_zero_denominator_or_null_input(spark):
    df = frame(spark, "part bigint, whole bigint", [(1, 8), (1, 0), (None, 2)])
    assert values(df, percent("part", "whole")) == [12.5, None, None]


def test_correlation_uses_only_complete_pairs(spark):
    pairs = np.random.default_rng(1).multivariate_normal(
        [1e9, 0], [[2, 1], [1, 1]], 300
    )
    df = frame(
        spark, "x double, y double", [*pairs.tolist(), (None, 50.0), (-7.0, None)]
    )
    assert collect_tuples(df.agg(correlation("x", "y"))) == [
        (pytest.approx(np.corrcoef(pairs.T)[0, 1]),)
    ]


@pytest.mark.parametrize(
    "pairs",
    [[], [(1.0, 2.0)], [(3.7, float(n)) for n in range(997)] + [(9.0, None)]],
    ids=["no rows", "one row", "constant side"],
)
def test_undefined_correlation_is_null(spark, pairs):
    df = frame(spark, "x double, y double", pairs).repartition(13)
    assert collect_tuples(df.agg(correlation("x", "y"), correlation("y", "x"))) == [
        (None, None)
    ]


def test_bin_label_assigns_boundary_values_to_upper_bin(spark):
    df = frame(spark, "x double", [(-1.0,), (9.99,), (10.0,), (20.0,), (None,)])
    label = bin_label("x", [10, 20], ["low", "mid", "high"])
    assert values(df, label) == ["low", "low", "mid", "high", None]


@pytest.mark.parametrize(("edges", "labels"), [([], "a"), ([1], "a"), ([2, 1], "abc")])
def test_bin_label_rejects_invalid_edges_or_labels(edges, labels):
    with pytest.raises(ValueError):
        bin_label("x", edges, list(labels))
