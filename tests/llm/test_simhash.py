import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyworks.llm import queries, simhash
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    row_multiset,
    documents,
    generate_text,
    reference_component_ids,
    read_stored_tuples,
)
from tests.support import frame, collect_tuples


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(ids, fingerprints, max_distance=2):
    pairs = combinations(range(len(ids)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return reference_component_ids(ids, edges)


def test_simhash_dedup_query_matches_brute_force(spark, warehouse):
    ids, texts = zip(*read_stored_tuples(warehouse, "documents", "doc_id", "text"))
    fingerprints = list(map(reference_fingerprint, texts))
    expected = zip(
        ids,
        (f"{value:016x}" for value in fingerprints),
        reference_groups(ids, fingerprints),
    )
    assert row_multiset(queries.simhash_dedup(spark, warehouse)) == Counter(expected)


def test_edge_case_rows_match_brute_force(spark):
    ids, texts = zip(*EDGE_CASE_DOCS)
    fingerprints = list(map(reference_fingerprint, texts))
    rows = simhash.find_near_duplicates(documents(spark, EDGE_CASE_DOCS)).collect()
    actual = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    )
    assert actual == Counter(
        zip(ids, fingerprints, reference_groups(ids, fingerprints))
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_masks_cover_hamming_distance_at_every_level(distance):
    masks = simhash.build_covering_masks(distance)
    for fixed_mask, level_masks in [
        (0, masks),
        (masks[-1], simhash.build_covering_masks(distance, masks[-1])),
    ]:
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        for differing_bits in combinations(free_bits, distance):
            assert any(not mask & sum(differing_bits) for mask in level_masks)


def test_splitting_oversized_buckets_preserves_connected_components(spark, at_scale):
    rng = random.Random(1)
    fingerprints = [-1 - rng.getrandbits(16) for _ in range(400)] + [7] * 200
    df = frame(spark, "doc_id bigint, fingerprint bigint", enumerate(fingerprints))
    grouped_df = simhash.group_fingerprints(df, bucket_size=4)
    expected = reference_groups(range(len(fingerprints)), fingerprints)
    assert sorted(collect_tuples(grouped_df, "doc_id", "component_id")) == list(
        enumerate(expected)
    )
    assert 50 < len(set(expected)) < 350


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_schema(spark):
    docs_df = documents(
        spark, [*EDGE_CASE_DOCS, (30, generate_text(40, 8).upper()), (4, "ONE")]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = Counter([1, 4, 5, 6, 7, 8, 8, None, None, -(2**63)])
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == expected


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0
