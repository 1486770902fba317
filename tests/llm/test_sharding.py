import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyworks.llm import queries
from tallyworks.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_shards,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_DOCS, row_multiset, documents, read_stored_tuples

NUM_KEYS = 60_000


def collect_shard_assignments(spark, shards):
    assignments_df = spark.range(NUM_KEYS).select(shard_for_key(col("id"), shards))
    return assignments_df.toArrow().column(0).to_numpy()


def assert_matches_weights(assignments, weights):
    expected = NUM_KEYS * np.array(weights) / sum(weights)
    assert (
        np.abs(np.bincount(assignments) - expected) <= 4.5 * np.sqrt(expected)
    ).all()


def assert_slots_are_contiguous(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def reference_size_and_checksum(doc_id, text):
    data = (text or "").encode()
    return doc_id, len(data) + 8, zlib.crc32(data)


@pytest.mark.parametrize("count", [1, 4, 11, 17, 24, 25])
def test_adding_shard_rebalances_rows_only_to_new_shard(spark, count):
    before, after = (
        collect_shard_assignments(spark, build_uniform_shards(n))
        for n in (count, count + 1)
    )
    assert set(after[before != after]) == {count}
    assert_matches_weights(after, [1] * (count + 1))


def test_decommissioning_shard_reassigns_only_its_rows(spark):
    shards = build_uniform_shards(24)
    before = collect_shard_assignments(spark, shards)
    after = collect_shard_assignments(
        spark, [replace(shard, vacant=shard.number == 5) for shard in shards]
    )
    assert set(before[before != after]) == {5}
    assert_matches_weights(after, [n != 5 for n in range(24)])


def test_reweighting_within_rack_reassigns_rows_only_within_rack(spark):
    shards = build_uniform_shards(24)
    weights = [1.5, 0.5] + [1] * 22
    before = collect_shard_assignments(spark, shards)
    after = collect_shard_assignments(
        spark, [replace(s, weight=weight) for s, weight in zip(shards, weights)]
    )
    assert {*before[before != after], *after[before != after]} == {0, 1, 2, 3}
    assert_matches_weights(after, weights)


def test_sharding_query_matches_reference_checksums_and_placement_invariants(
    spark, warehouse
):
    rows = queries.sharding(spark, warehouse).collect()
    docs = read_stored_tuples(warehouse, "documents", "doc_id", "text")
    assert Counter(row[:3] for row in rows) == Counter(
        reference_size_and_checksum(*doc) for doc in docs
    )
    assert {(row.law, row.shard) for row in rows} == {("key", n) for n in range(24)}
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {24}
    assert_slots_are_contiguous(rows)


def test_edge_case_rows_get_slots_and_are_written_to_assigned_shards(
    spark, at_scale, tmp_path
):
    docs = EDGE_CASE_DOCS + [(8, "a copy")] * 200
    manifest_df = assign_shards(documents(spark, docs), build_uniform_shards(3))
    rows = manifest_df.collect()
    assert Counter(row[:3] for row in rows) == Counter(
        reference_size_and_checksum(*doc) for doc in docs
    )
    assert len({(row.doc_id, row.shard) for row in rows}) == len(dict(docs))
    assert_slots_are_contiguous(rows)

    write_shards(
        documents(spark, docs), build_uniform_shards(3), str(tmp_path / "shards")
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert row_multiset(written_df, "doc_id", "shard") == row_multiset(
        manifest_df, "doc_id", "shard"
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), build_uniform_shards(3)).count() == 0


@pytest.mark.parametrize(
    "shards", [[], [Shard("a", "b", 0, 0.0)], build_uniform_shards(1) * 2]
)
def test_rejects_invalid_shard_topology(shards):
    with pytest.raises(ValueError):
        shard_for_key(None, shards)
