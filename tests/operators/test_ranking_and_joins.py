import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lit, spark_partition_id, when

from tallyworks.operators.filters import apply_optional_filters
from tallyworks.operators.joins import (
    find_hot_keys,
    join_group_stats,
    compute_key_coverage,
    salted_join,
)
from tallyworks.operators.ranking import (
    top_n_per_group,
    top_n_per_group_with_ties,
    top_n_rows,
)
from tests.support import (
    NO_COALESCE_SETTINGS,
    assert_same_rows,
    frame,
    temporary_settings,
    collect_tuples,
    values,
)


def test_top_n_rows_breaks_ties_on_remaining_columns_with_nulls_last(spark):
    rows = [
        ("b", 1),
        (None, 1),
        ("B", 1),
        ("z", 2),
        ("a", None),
        ("\N{GRINNING FACE}", 1),
    ]
    scored_df = frame(spark, "name string, score bigint", rows).repartition(3)
    assert values(top_n_rows(scored_df, 4, desc("score")), "name") == [
        "z",
        "B",
        "b",
        rows[-1][0],
    ]


def test_top_n_per_group_assigns_ranks(spark):
    df = frame(spark, "g string, x bigint", [("a", 1), ("a", 3), ("a", 2), (None, 5)])
    top_df = top_n_per_group(df, "g", 2, desc("x"))
    assert_same_rows(collect_tuples(top_df), [("a", 3, 1), ("a", 2, 2), (None, 5, 1)])


@pytest.mark.parametrize("places", [1, 3])
def test_top_n_per_group_with_ties_matches_rank_window(spark, places):
    rng = random.Random(places)
    groups = [None, "", *map(str, range(60))]
    scores = [None, -1.0, 0.0, 1.5, 2.0, 7.0, 9.0]
    rows = [(rng.choice(groups), rng.choice(scores), n) for n in range(400)]
    scored_df = frame(spark, "g string, score double, n bigint", rows)
    rank = F.rank().over(Window.partitionBy("g").orderBy(desc("score")))
    expected_df = (
        scored_df.dropna(subset="score")
        .withColumn("r", rank)
        .filter(col("r") <= places)
    )
    top_df = top_n_per_group_with_ties(scored_df, "g", "score", places)
    assert_same_rows(collect_tuples(top_df), collect_tuples(expected_df.drop("r")))


def test_tied_duplicate_rows_stay_distributed_across_partitions(spark):
    duplicates_df = spark.range(0, 8000, numPartitions=8).select(
        lit("only").alias("g"), floor(col("id") / 8000).alias("score")
    )
    with temporary_settings(spark, NO_COALESCE_SETTINGS):
        top_df = top_n_per_group_with_ties(duplicates_df, "g", "score", 3)
        partition_ids = values(top_df, spark_partition_id())
    assert len(partition_ids) == 8000
    assert max(map(partition_ids.count, set(partition_ids))) <= 2000


@pytest.mark.parametrize(
    "broadcast_bytes", [10**6, 200, 1], ids=["all fit", "some fit", "none"]
)
def test_join_group_stats_result_is_independent_of_broadcast_limit(
    spark, broadcast_bytes
):
    group_sizes = {"hot": 50, None: 20, "": 3, "a": 2, "b": 2, "c": 1}
    rows = [(group, n) for group, size in group_sizes.items() for n in range(size)]
    df = frame(spark, "g string, n bigint", [*rows, ("without stats", 0)])
    stats_df = frame(spark, "g string, size bigint", group_sizes.items())
    joined_df = join_group_stats(
        df, stats_df, "g", "size", broadcast_bytes=broadcast_bytes
    )
    assert_same_rows(
        collect_tuples(joined_df), [(group, n, group_sizes[group]) for group, n in rows]
    )


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the keys are 7, a third are null, and the rest are unique."""
    remainder = col("id") % 3
    key = when(remainder == 0, 7).when(remainder == 1, col("id"))
    return spark.range(0, 150_000, numPartitions=32).select(key.alias("k"), "id")


def test_find_hot_keys_returns_only_skewed_keys(skewed):
    assert set(find_hot_keys(skewed, "k")) == {7, None}
    assert find_hot_keys(skewed, "id") == []


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_keys(spark, skewed, how):
    lookup_df = spark.range(100_000).select(
        col("id").alias("k"), (-col("id")).alias("found")
    )
    shuffle_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
    }
    with temporary_settings(spark, NO_COALESCE_SETTINGS | shuffle_join_settings):
        joined_df = salted_join(skewed, lookup_df, "k", [7, None, -1], how)
        partition_sizes = values(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
        actual = joined_df.toArrow().sort_by("id").to_pydict()
    assert (
        actual == skewed.join(lookup_df, "k", how).toArrow().sort_by("id").to_pydict()
    )
    assert max(partition_sizes) < sum(partition_sizes) / 8


def test_key_coverage_accounts_for_every_left_row(spark):
    left_df = frame(
        spark, "k string", [(None,), ("lost",), ("lost",), ("one",), *[("many",)] * 3]
    )
    right_df = frame(
        spark, "k string", [(None,), ("one",), ("One",), ("many",), ("many",)]
    )
    assert collect_tuples(compute_key_coverage(left_df, right_df, "k")) == [
        (7, 1, 2, 1, 3)
    ]


@pytest.mark.parametrize(
    ("criteria", "kept"),
    [
        ({"equal": {"x": None}, "at_least": {"x": None}}, [-1, 0, 1, None]),
        ({"equal": {"x": 0}}, [0]),
        ({"at_least": {"x": 0}}, [0, 1]),
        ({"at_most": {"x": 0}}, [-1, 0]),
    ],
)
def test_optional_filters_skip_none_but_apply_zero(spark, criteria, kept):
    df = frame(spark, "x bigint", [(-1,), (0,), (1,), (None,)])
    assert values(apply_optional_filters(df, **criteria), "x") == kept
