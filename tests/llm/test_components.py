import random

import pytest
from pyspark.sql.functions import col, least, lit

from tallyworks.llm import components
from tallyworks.llm.components import with_connected_components
from tallyworks.llm.frames import with_rank
from tests.llm.corpus import reference_component_ids
from tests.support import frame, collect_tuples


@pytest.mark.parametrize("per_bucket", [10, 10**6])
def test_components_match_reference_on_chain_star_and_random_graphs(
    spark, monkeypatch, per_bucket
):
    monkeypatch.setattr(components, "_LINKS_PER_BUCKET", per_bucket)
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(1500)] + [(2000, n) for n in range(1600, 2600)]
    edges += [
        (rng.randrange(2700, 4000), rng.randrange(2700, 4000)) for _ in range(700)
    ]
    ids = rng.sample(range(-5000, 5000), 4000)
    edge_rows = [(a, b, min(ids[a], ids[b])) for a, b in edges]
    result_df = with_connected_components(
        frame(spark, "n bigint, id bigint", enumerate(ids)),
        "n",
        "id",
        frame(spark, "node bigint, parent bigint, least_id bigint", edge_rows),
    )
    rows = sorted(collect_tuples(result_df, "n", "component_id", "component_key"))
    assert [row[1] for row in rows] == reference_component_ids(ids, edges)
    assert len({row[1:] for row in rows}) == len({row[1] for row in rows})
    assert len({row[1:] for row in rows}) == len({row[2] for row in rows})


def test_ranks_are_consecutive_across_partitions(spark, at_scale):
    df = spark.range(900).withColumn("kind", least(col("id") % 9, lit(2)))
    ranked = sorted(
        collect_tuples(with_rank(df, "kind", ["id"], "rank"), "kind", "id", "rank")
    )
    assert [rank for *_, rank in ranked] == [*range(100), *range(100), *range(700)]
