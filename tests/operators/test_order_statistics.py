"""Test exact quantiles against NumPy and n-tiles against Spark's single-partition ``ntile``."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    lit,
    ntile,
    spark_partition_id,
)

from tallyworks.operators import sorted_blocks
from tallyworks.operators.quantiles import ValueDistribution
from tallyworks.operators.tiles import top_n_rows_with_ntile, with_ntiles
from tests.support import (
    NO_COALESCE_SETTINGS,
    assert_same_rows,
    frame,
    temporary_settings,
    collect_tuples,
    values,
)


@pytest.fixture(autouse=True)
def many_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(sorted_blocks, "BLOCK_BITS", 3)
    with temporary_settings(spark, NO_COALESCE_SETTINGS):
        yield


def test_quantiles_match_numpy(spark):
    rng = random.Random(5)
    groups = {
        "hot": [rng.uniform(-50, 50) for _ in range(3001)],
        "repeats": [float(rng.randrange(5)) for _ in range(500)],
        "narrow": [1000 + rng.random() * 1e-6 for _ in range(200)],
        "pair": [1.0, 2.0],
        "": [7.0],
        None: [3.0, 3.0, 9.0, 4.0],
    }
    rows = [(group, x) for group, numbers in groups.items() for x in [*numbers, None]]
    quantiles = {"low": 0, "q1": 0.25, "median": 0.5, "p93": 0.93, "high": 1}
    summary_df = ValueDistribution(
        frame(spark, "g string, x double", rows), "g", "x"
    ).describe(quantiles)
    expected = [
        (
            group,
            len(xs),
            float(np.mean(xs)),
            *np.quantile(xs, list(quantiles.values())).tolist(),
        )
        for group, xs in groups.items()
    ]
    assert summary_df.columns == ["g", "group_size", "mean", *quantiles]
    assert_same_rows(collect_tuples(summary_df), expected)


def test_describe_filters_small_groups_and_rejects_invalid_quantiles(spark):
    df = frame(spark, "g string, x double", [("a", 1.0)] * 3 + [("b", 1.0)] * 2)
    distribution = ValueDistribution(df, "g", "x")
    assert values(distribution.describe({"median": 0.5}, min_size=3), "g") == ["a"]
    with pytest.raises(ValueError):
        distribution.describe({"beyond": 1.5})


def test_single_large_group_is_distributed_across_partitions(spark):
    df = spark.range(8000).select(lit("only").alias("g"), col("id").alias("x"))
    counts_df = ValueDistribution(df, "g", "x").counts()
    assert max(values(counts_df.groupBy(spark_partition_id()).count(), "count")) < 2000


@pytest.mark.parametrize(
    ("size", "tiles"), [(0, 4), (1, 4), (3, 4), (5, 4), (1002, 4), (333, 10)]
)
def test_with_ntiles_matches_ntile_window(spark, size, tiles):
    rng = random.Random(size)
    keys = [None, *rng.sample(range(-(2**60), 2**60), size)][:size]
    df = frame(
        spark,
        "key bigint, tied bigint, spread double, absent double",
        [(key, rng.choice([1, 1, 1, 2, None]), rng.gauss(0, 1), None) for key in keys],
    )
    measures = {f"{name}_tile": col(name) for name in ("tied", "spread", "absent")}
    nulls_last = asc_nulls_last
    expected_df = df.withColumns(
        {
            name: ntile(tiles).over(
                Window.orderBy(nulls_last(measure), nulls_last("key"))
            )
            for name, measure in measures.items()
        }
    )
    assert_same_rows(
        collect_tuples(with_ntiles(df, "key", measures, tiles)),
        collect_tuples(expected_df),
    )


@pytest.mark.parametrize(("size", "limit"), [(2, 5), (10, 10), (11, 7), (100, 30)])
def test_top_n_rows_retain_global_ntile(spark, size, limit):
    df = frame(
        spark, "name bigint, score bigint", [(n, n % 5 or None) for n in range(size)]
    )
    sort_order = [desc("score"), "name"]
    expected_df = df.withColumn(
        "tile", ntile(4).over(Window.orderBy(*sort_order))
    ).orderBy(*sort_order)
    top_df = top_n_rows_with_ntile(df, "tile", limit, desc("score"))
    assert collect_tuples(top_df) == collect_tuples(expected_df)[:limit]
