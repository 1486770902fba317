"""Connected components of a near-duplicate graph.

Nodes are hash-partitioned into buckets. In each iteration, a bucket receives the edges incident to
its nodes and contracts them to stars: each node points to the smallest node of its component in its
own bucket, and only those local roots point to other buckets (Kim, Park et al., "UniCon: A Unified
Star-Operation to Efficiently Find Connected Components", 2022). Here, local roots point to the
smallest node in a group of buckets, and so on up to the root. This avoids skew: a component with a
third of all nodes stays distributed across every bucket, and the root's bucket is not overloaded
regardless of the number of buckets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    least,
    lit,
    nullif,
    pmod,
    xxhash64,
)

from tallyworks.llm.frames import join_lookup
from tallyworks.session import materialize

# ``least_id`` is the smallest row id known to be reachable through the edge.
EDGE_SCHEMA = "node bigint, parent bigint, least_id bigint"

_LINKS_PER_BUCKET = 250_000
_FAN_IN = 16
_MAX_CHILDREN = 64
_NULL_ID_SENTINEL = np.iinfo(np.int64).max


def with_connected_components(
    df: DataFrame, node: str, id_col: str, edges: DataFrame
) -> DataFrame:
    """Add the ``component_id`` and ``component_key`` of each row's ``node``.

    The id is the smallest ``id_col`` value in the component, or null if all are null. The key is
    the hash of one of its nodes, and distinguishes components even if ids are null or duplicated.
    """
    keyed_df = df.withColumn("_node", xxhash64(node))
    return join_lookup(keyed_df, _find_roots(edges), "_node", "left").select(
        *df.columns,
        least(id_col, nullif("_least_id", lit(_NULL_ID_SENTINEL))).alias(
            "component_id"
        ),
        coalesce("_root", "_node").alias("component_key"),
    )


def build_spanning_forest(
    nodes: np.ndarray,
    ids: pa.Array | pa.ChunkedArray,
    left: np.ndarray,
    right: np.ndarray,
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Reduce the index pairs found in one task to a single edge per paired node.

    Returns the indices of those nodes and their edges. The edges form trees with bounded fan-out,
    in which each root has a self-loop.
    """
    has_edge = np.zeros(len(nodes), bool)
    has_edge[left] = has_edge[right] = True
    roots = _find_local_roots(len(nodes), left, right)
    min_ids = _min_id_per_root(
        len(nodes), roots, ids.fill_null(_NULL_ID_SENTINEL).to_numpy()
    )
    order = np.flatnonzero(has_edge)[np.argsort(roots[has_edge], kind="stable")]
    component_starts = np.searchsorted(roots[order], roots[order])
    parents = order[
        component_starts + (np.arange(len(order)) - component_starts) // _MAX_CHILDREN
    ]
    edges = {
        "node": nodes[order],
        "parent": nodes[parents],
        "least_id": min_ids[roots[order]],
    }
    return order, pa.record_batch(edges)


def _find_roots(edges: DataFrame) -> DataFrame:
    """Return the root and minimum id for every node that has an edge, keyed by node hash."""
    # XXH64 is a bijection on 64-bit integers. Hashing randomises the node order, so even a long
    # chain converges in a logarithmic number of iterations.
    edges = edges.withColumns(
        {endpoint: xxhash64(endpoint) for endpoint in ("node", "parent")}
    )
    edges = materialize(edges).withColumn("root", least("node", "parent"))
    num_buckets = max(_FAN_IN, edges.count() // _LINKS_PER_BUCKET)
    endpoint_buckets = array_distinct(
        array(pmod("node", num_buckets), pmod("parent", num_buckets))
    )
    while True:
        edges = materialize(
            edges.filter(col("node") != col("parent"))
            .select(
                "node",
                "parent",
                "least_id",
                "root",
                explode(endpoint_buckets).alias("bucket"),
            )
            .groupBy("bucket")
            .applyInArrow(
                lambda bucket_edges: _contract_to_stars(bucket_edges, num_buckets),
                f"{EDGE_SCHEMA}, root bigint, at_home boolean, changed boolean",
            )
        )
        if edges.filter("changed").isEmpty():
            converged_df = edges.filter("at_home").select("node", "root", "least_id")
            return converged_df.toDF("_node", "_root", "_least_id")


def _contract_to_stars(edges: pa.Table, num_buckets: int) -> pa.Table:
    """Run one iteration of star contraction on a single bucket.

    Each edge is labelled with the smallest node and id known to be reachable. Once no bucket has
    connected edges with different labels, the labels have converged within every component.
    """
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["parent"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    roots = _find_local_roots(len(nodes), left, right)
    labels = {name: edges[name].to_numpy() for name in ("least_id", "root")}
    min_labels = {
        name: _min_id_per_root(len(nodes), roots[left], labels[name])[roots]
        for name in labels
    }
    changed = any((min_labels[name][left] != labels[name]).any() for name in labels)

    node_buckets = nodes % num_buckets
    node_indices = np.arange(len(nodes))
    parents, span = node_indices, 1
    while span < num_buckets * _FAN_IN:
        group_keys = roots * num_buckets + node_buckets // span
        _, first_indices, group_ids = np.unique(
            group_keys, return_index=True, return_inverse=True
        )
        parents = np.where(parents == node_indices, first_indices[group_ids], parents)
        span = span * _FAN_IN
    return pa.table(
        {
            "node": nodes,
            "parent": nodes[parents],
            **min_labels,
            "at_home": node_buckets == edges["bucket"][0].as_py(),
            "changed": np.full(len(nodes), changed),
        }
    )


def _find_local_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest index connected to each of ``count`` nodes, using union-find."""
    roots = np.arange(count)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        left, right = roots[left], roots[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return roots


def _min_id_per_root(count: int, roots: np.ndarray, ids: np.ndarray) -> np.ndarray:
    min_ids = np.full(count, _NULL_ID_SENTINEL)
    np.minimum.at(min_ids, roots, ids)
    return min_ids
