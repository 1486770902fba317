"""Near-duplicate detection by cosine similarity of embeddings, using product quantization.

1. Exact duplicates are collapsed into one weighted vector.
2. A quantizer is fitted on a bounded sample. Each vector is then assigned its inverted list, the
   PQ code of its residual, and the lists it must probe.
3. Only the codes are shuffled to the probed lists, in tiles of bounded size. Lookup tables estimate
   their distance to the list's members, and every pair that could match given the quantization
   error is shortlisted.
4. The shortlisted vectors are fetched and reranked by exact cosine similarity. Each tile emits one
   edge and one neighbor count per vector rather than all matching pairs.

Both the probes and the shortlist are derived from the triangle inequality, so no match is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exists,
    explode,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallyworks.llm import frames
from tallyworks.llm.batches import (
    to_binary_array,
    split_into_chunks,
    to_byte_buffer,
    lengths_to_offsets,
)
from tallyworks.llm.components import (
    EDGE_SCHEMA,
    build_spanning_forest,
    with_connected_components,
)
from tallyworks.llm.quantizer import DISTANCE_TOLERANCE, ProductQuantizer
from tallyworks.session import materialize

MIN_COSINE = 0.98

_INDEX_SCHEMA = "home int, probes array<int>, code binary, error double"
_TILE_KEYS = ("label", "width", "list", "tile")
_ROLE_COLUMNS = ("is_member", "is_searcher")
_MIN_SAMPLES_PER_LIST = 8
_VECTOR_BATCH_SIZE = 1024


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    *,
    min_cosine: float = MIN_COSINE,
    sample_size: int = 32_768,
    list_size: int = 256,
    subspaces: int = 16,
    tile_size: int = 1024,
) -> DataFrame:
    """Link rows with the same ``label`` and an ``embedding`` similarity of at least ``min_cosine``.

    Returns, for each row, ``vec_id``, ``n_links`` (the number of directly linked rows),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether that id is
    its own).

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a
    null or non-finite value. Vectors of different dimensions are not compared. Duplicate rows are
    linked to each other. A row with a null id is linked and counted, but never supplies a component
    id and is never kept. Other columns are ignored, and empty input gives empty output.

    The remaining parameters only affect performance. The quantizer is fitted on at most
    ``sample_size`` vectors, with one inverted list per ``list_size`` vectors of the largest label,
    capped at an eighth of the sample size. Each task compares about ``tile_size`` by ``tile_size``
    vectors at a time.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("A cosine lies between -1 and 1.")
    keyed_df = embeddings.select(
        col("vec_id").cast("bigint"), "label", "embedding", _exact_duplicate_key()
    )
    unique_vectors = frames.with_unique_id(
        keyed_df.filter(col("copy_key").isNotNull())
        .groupBy("copy_key", "label", "embedding")
        .agg(F.min("vec_id").alias("least_id"), count("*").alias("copies"))
        .withColumn("width", F.size("embedding")),
        "node",
    )
    quantizer = _fit_quantizer(unique_vectors, sample_size, list_size, subspaces)
    edges = materialize(
        _search_neighbors(
            unique_vectors.drop("copy_key"), quantizer, min_cosine, tile_size
        )
    )

    neighbor_counts = edges.groupBy("node").agg(F.sum("near").alias("near"))
    nodes = unique_vectors.select("copy_key", "node", "least_id", "copies").join(
        neighbor_counts, "node", "left"
    )
    linked_nodes = (
        with_connected_components(nodes, "node", "least_id", edges.drop("near"))
        .withColumn("n_links", col("copies") - 1 + zeroifnull("near"))
        .filter(col("n_links") > 0)
        .select("copy_key", "n_links", "component_id")
    )
    component_id = coalesce("component_id", "vec_id")
    return frames.join_lookup(
        keyed_df, materialize(linked_nodes), "copy_key", "left"
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _exact_duplicate_key() -> Column:
    """Return a 128-bit hash of the label and vector, or null if either is invalid."""
    is_valid = (
        col("label").isNotNull()
        & forall("embedding", lambda x: F.abs(x) < math.inf)
        & exists("embedding", lambda x: x != 0)
    )
    hashes = (F.hex(xxhash64(lit(salt), "label", "embedding")) for salt in range(2))
    return when(is_valid, concat_ws(":", *hashes)).alias("copy_key")


def _fit_quantizer(
    unique_vectors: DataFrame, sample_size: int, list_size: int, subspaces: int
) -> ProductQuantizer:
    group_sizes = unique_vectors.groupBy("label", "width").count()
    total, largest_group = group_sizes.agg(
        F.sum("count"), F.max(struct("count", "width"))
    ).first()
    if not total:
        return ProductQuantizer.fit(np.zeros((1, 1)), 1, 1)
    sample_key = frames.uniform("copy_key")
    # Pre-filter to avoid sorting most rows. The filter oversamples, so the limit sets the size.
    sample_df = (
        unique_vectors.filter(sample_key <= (2 * sample_size + 50) / total)
        .orderBy(sample_key)
        .limit(sample_size)
    )
    sample = sample_df.select("embedding").toArrow()["embedding"].combine_chunks()
    num_lists = math.ceil(
        min(largest_group["count"] / list_size, sample_size / _MIN_SAMPLES_PER_LIST)
    )
    starts = range(0, len(sample), _VECTOR_BATCH_SIZE)
    points = [
        _normalize_vectors(sample.slice(start, _VECTOR_BATCH_SIZE), largest_group.width)
        for start in starts
    ]
    return ProductQuantizer.fit(np.vstack(points), num_lists, subspaces)


def _search_neighbors(
    unique_vectors: DataFrame,
    quantizer: ProductQuantizer,
    min_cosine: float,
    tile_size: int,
) -> DataFrame:
    """Return one edge and a count of neighboring rows (``near``) per tile and linked vector."""
    schema = StructType([*unique_vectors.schema, *StructType.fromDDL(_INDEX_SCHEMA)])
    radius = math.sqrt(2 - 2 * min_cosine)
    index = materialize(
        unique_vectors.mapInArrow(partial(_index_vectors, quantizer, radius), schema)
    )
    tiles = _assign_tiles(index, tile_size)
    candidates = tiles.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: _shortlist_candidates(quantizer, radius, tile),
        tiles.select(*_TILE_KEYS, *_ROLE_COLUMNS, "node").schema,
    )
    return (
        candidates.join(index.drop("label", "width", "code", "error"), "node")
        .groupBy(*_TILE_KEYS)
        .applyInArrow(
            lambda tile: _rerank_candidates(min_cosine, tile),
            f"{EDGE_SCHEMA}, near bigint",
        )
    )


def _index_vectors(
    quantizer: ProductQuantizer, radius: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _VECTOR_BATCH_SIZE):
            chunk = batch.slice(start, _VECTOR_BATCH_SIZE)
            points = _normalize_vectors(
                chunk["embedding"], quantizer.centroids.shape[1]
            )
            assigned_lists, probe_mask = quantizer.probe(points, radius)
            codes, errors = quantizer.encode(points, assigned_lists)
            probed_lists = probe_mask.nonzero()[1].astype(np.int32)
            index_columns = {
                "home": assigned_lists.astype(np.int32),
                "probes": pa.ListArray.from_arrays(
                    lengths_to_offsets(probe_mask.sum(axis=1)), probed_lists
                ),
                "code": to_binary_array(
                    codes.ravel(), np.arange(len(chunk) + 1) * codes.shape[1]
                ),
                "error": errors,
            }
            yield pa.record_batch(
                dict(zip(chunk.schema.names, chunk.columns)) | index_columns
            )


def _assign_tiles(index: DataFrame, tile_size: int) -> DataFrame:
    """Assign vectors to tiles of the lists they probe, so each member-query pair shares one tile.

    An oversized list is split into a grid, with its members along the rows and its queries (the
    vectors that probe it, members included) along the columns. Any other list is a single tile.
    """
    is_assigned_list = col("list") == col("home")
    probes = index.withColumn("list", explode("probes"))
    probes = probes.withColumn("cell", xxhash64("label", "width", "list"))
    grids = probes.groupBy("cell").agg(
        ceil(count_if(is_assigned_list) / tile_size).alias("rows"),
        ceil(count("*") / tile_size).alias("columns"),
    )
    oversized_lists = materialize(grids.filter(col("columns") > 1))

    num_rows, num_columns = (greatest(name, lit(1)) for name in ("rows", "columns"))
    row, column = (pmod(xxhash64("node"), size) for size in (num_rows, num_columns))
    column_tiles = sequence(column, (num_rows - 1) * num_columns + column, num_columns)
    row_tiles = sequence(row * num_columns, (row + 1) * num_columns - 1)
    tile = col("tile")
    is_member = is_assigned_list & (floor(tile / num_columns) == row)
    return (
        frames.join_lookup(probes, oversized_lists, "cell", "left")
        .withColumn(
            "tile",
            explode(
                when(is_assigned_list, array_union(column_tiles, row_tiles)).otherwise(
                    column_tiles
                )
            ),
        )
        .withColumns(
            {"is_member": is_member, "is_searcher": tile % num_columns == column}
        )
        .withColumn("embedding", when(is_member, col("embedding")))
        .select(
            *_TILE_KEYS, *_ROLE_COLUMNS, "node", "embedding", "home", "code", "error"
        )
    )


def _shortlist_candidates(
    quantizer: ProductQuantizer, radius: float, tile: pa.Table
) -> pa.Table:
    """Return the members and queries that may have a match in the tile, based on PQ distances."""
    tile = tile.combine_chunks().to_batches()[0]
    members, queries = (np.flatnonzero(tile[role]) for role in _ROLE_COLUMNS)
    nodes = tile["node"].to_numpy()
    query_rows = tile.take(queries)
    codes = to_byte_buffer(query_rows["code"])[0].reshape(
        len(query_rows), len(quantizer.codebooks)
    )
    points = _normalize_vectors(
        tile["embedding"].take(members), quantizer.centroids.shape[1]
    )
    approx_sq_distances = quantizer.squared_distances(
        codes, query_rows["home"].to_numpy(), points
    )
    max_sq_distances = (
        radius + query_rows["error"].to_numpy()
    ) ** 2 + DISTANCE_TOLERANCE
    is_candidate = (approx_sq_distances <= max_sq_distances[:, None]) & (
        nodes[queries, None] != nodes[members]
    )

    is_member, is_query = np.zeros((2, len(tile)), bool)
    is_member[members], is_query[queries] = is_candidate.any(axis=0), is_candidate.any(
        axis=1
    )
    columns = [*tile.select(list(_TILE_KEYS)).columns, is_member, is_query, nodes]
    return pa.table(columns, [*_TILE_KEYS, *_ROLE_COLUMNS, "node"]).filter(
        is_member | is_query
    )


def _rerank_candidates(min_cosine: float, tile: pa.Table) -> pa.Table:
    tile = tile.combine_chunks().to_batches()[0]
    members, queries = (np.flatnonzero(tile[role]) for role in _ROLE_COLUMNS)
    points = _normalize_vectors(tile["embedding"], tile["width"][0].as_py())
    is_match = points[members] @ points[queries].T >= min_cosine
    is_match &= _owned_pairs_mask(tile, members, queries)
    duplicate_counts = tile["copies"].to_numpy()
    neighbor_counts = np.zeros(len(tile), np.int64)
    neighbor_counts[members] += is_match @ duplicate_counts[queries]
    neighbor_counts[queries] += duplicate_counts[members] @ is_match

    left, right = is_match.nonzero()
    nodes = tile["node"].to_numpy()
    positions, edges = build_spanning_forest(
        nodes, tile["least_id"], members[left], queries[right]
    )
    return pa.table(edges).append_column("near", pa.array(neighbor_counts[positions]))


def _owned_pairs_mask(
    tile: pa.RecordBatch, members: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Return a mask of the member-query pairs this tile owns, to avoid double counting.

    Vectors that probe each other's list are paired twice, and counted where the smaller node is
    the query.
    """
    nodes = tile["node"].to_numpy()
    probes = tile["probes"].take(members)
    query_lists, query_list_indices = np.unique(
        tile["home"].to_numpy()[queries], return_inverse=True
    )
    probed_lists = probes.flatten().to_numpy()
    member_indices = probes.value_parent_indices().to_numpy()
    is_query_list = np.isin(probed_lists, query_lists)
    probe_mask = np.zeros((len(members), len(query_lists)), bool)
    probe_mask[
        member_indices[is_query_list],
        np.searchsorted(query_lists, probed_lists[is_query_list]),
    ] = True
    return ~probe_mask[:, query_list_indices] | (
        nodes[queries] < nodes[members][:, None]
    )


def _normalize_vectors(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """L2-normalize the vectors and return them as a matrix with ``dim`` columns.

    Vectors of another dimension are then zero-padded or truncated, which never increases distances.
    """
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    starts, (rows, columns) = lengths_to_offsets(lengths)[:-1], split_into_chunks(
        lengths, 1
    )
    # Divide by the largest component first so that squaring cannot overflow.
    values /= np.maximum.reduceat(np.abs(values), starts)[rows]
    values /= np.sqrt(np.add.reduceat(values**2, starts))[rows]
    matrix = np.zeros((len(lengths), dim))
    in_bounds = columns < dim
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix
