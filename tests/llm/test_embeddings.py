import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tallyworks.llm import queries
from tallyworks.llm.embeddings import find_near_duplicate_vectors
from tallyworks.llm.quantizer import ProductQuantizer
from tests.llm.corpus import (
    assert_matches_statement,
    row_multiset,
    reference_component_ids,
    with_colliding_columns,
)

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def make_embeddings_table(rows):
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def make_embeddings_df(spark, rows):
    return with_colliding_columns(spark.createDataFrame(make_embeddings_table(rows)))


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_clustered_vectors(count):
    """Generate labelled vectors in clusters whose cosine similarities straddle the threshold.

    One cluster holds a third of the vectors, and some vectors are exact duplicates.
    """
    rng = np.random.default_rng(0)
    cluster_ids = np.where(np.arange(count) % 3, rng.integers(1, count // 5, count), 0)
    vectors = l2_normalize(rng.normal(size=(count, 24)))[cluster_ids] + rng.normal(
        0, 0.03, (count, 24)
    )
    vectors[-30:] = vectors[:30]
    return vectors, rng.integers(2, size=count)


def test_finds_each_pair_exactly_once_across_inverted_lists_and_tiles(spark, at_scale):
    vectors, labels = generate_clustered_vectors(900)
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels == labels[:, None]
    )
    component_ids = reference_component_ids(range(900), np.argwhere(adjacency).tolist())
    expected = [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(900)
    ]
    df = make_embeddings_df(spark, zip(range(900), vectors.tolist(), labels.tolist()))
    result_df = find_near_duplicate_vectors(
        df, sample_size=400, list_size=12, subspaces=3, tile_size=40
    )
    assert row_multiset(result_df) == Counter(expected)


def test_query_matches_reference_sql(spark, warehouse, tmp_path):
    vectors, labels = generate_clustered_vectors(300)
    rows = zip(range(300), vectors.tolist(), labels.tolist())
    pq.write_table(make_embeddings_table(rows), tmp_path / "embeddings.parquet")
    for data_dir in (warehouse, str(tmp_path)):
        result_df = queries.embedding_dedup(spark, data_dir)
        assert_matches_statement(result_df, data_dir, "embeddings", "embedding_dedup")


def test_edge_case_vectors_labels_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    rows = [(100 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(112, [1.0, 2.0], None), (113, [1.0, 2.0], None), (114, [1.0, 2.0], 2)]
    rows += [
        (5, [1.0, 2.0], 1),
        (5, [1.0, 2.0], 1),
        (None, [2.0, 4.1], 1),
        (9, [1e300, 2e300], 1),
    ]
    rows += [
        (20, [1.0, 2.0, 0.0], 1),
        (21, [1.0, 2.0, 0.01], 1),
        (22, [1.0, 2.0, 9.0], 1),
    ]
    rows += [(None, [-1.0, -2.0], 1)]
    expected = [(n, 0, n, True) for n in [*range(100, 115), 22]] + [
        (None, 0, None, False)
    ]
    expected += [
        (5, 3, 5, True),
        (5, 3, 5, True),
        (None, 3, 5, False),
        (9, 3, 5, False),
    ]
    expected += [(20, 1, 20, True), (21, 1, 20, False)]
    assert row_multiset(
        find_near_duplicate_vectors(make_embeddings_df(spark, rows))
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).count() == 0


def test_distance_estimates_are_within_quantization_error_and_prune_most_pairs():
    vectors = l2_normalize(np.random.default_rng(1).normal(size=(2000, 32)))
    quantizer = ProductQuantizer.fit(vectors, lists=5, subspaces=8)
    list_ids, _ = quantizer.probe(vectors, 0.2)
    codes, errors = quantizer.encode(vectors, list_ids)
    estimates = np.sqrt(
        quantizer.squared_distances(codes, list_ids, vectors[:50]).clip(0)
    )
    exact = np.linalg.norm(vectors[:, None] - vectors[:50], axis=2)
    assert (np.abs(estimates - exact) <= errors[:, None] + 1e-4).all()
    assert (estimates <= 0.2 + errors[:, None]).mean() < 0.01
