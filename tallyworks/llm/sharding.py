"""Shard assignment by weighted rendezvous hashing over a tree of regions, racks and shards.

Each row is routed down from the root. At each level, every child gets an exponentially distributed
score, derived from the hash of the row's key and the child's name with its weight as the rate. The
lowest score is selected ("straw" selection; Weil et al., "CRUSH", 2006). Shards therefore receive
rows in proportion to their weights, and changing a weight moves rows only into or out of the
subtrees whose weights changed.

Adding a shard should move rows only into that shard, but it also changes the weights of its rack
and region. To avoid this, a tree can contain *vacant* placeholder shards. They are weighted and
scored like real shards, but when one has the lowest score in a subtree, that subtree is penalized
by the gap to its best real shard. The exponential distribution is memoryless, so the proportions
remain exact.

Implemented entirely in Spark SQL: no Python runs on the executors.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    crc32,
    from_json,
    length,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyworks.llm import frames

# A stored record consists of a header of this size followed by the text.
RECORD_HEADER_BYTES = 8

_TREE_DEPTH = 3


@dataclass(frozen=True, order=True)
class Shard:
    """A shard's location in the tree and relative weight. A ``vacant`` shard receives no rows."""

    region: str
    rack: str
    number: int
    weight: float = 1.0
    vacant: bool = False


def build_uniform_shards(
    num_shards: int, *, shards_per_rack: int = 4, racks_per_region: int = 3
) -> list[Shard]:
    """Build equally weighted shards, numbered from 0, filling racks and regions sequentially.

    The last region is padded with vacant shards, so adding a shard moves rows only into that shard.
    """
    shards_per_region = shards_per_rack * racks_per_region
    return [
        Shard(
            f"region-{n // shards_per_region}",
            f"rack-{n // shards_per_rack}",
            n,
            vacant=n >= num_shards,
        )
        for n in range(math.ceil(num_shards / shards_per_region) * shards_per_region)
    ]


def shard_for_key(key: Column, shards: Iterable[Shard]) -> Column:
    """Return the shard number for ``key``. Equal keys, including nulls, map to the same shard."""
    shards = sorted(shards)
    if all(shard.vacant for shard in shards) or not all(
        shard.weight > 0 for shard in shards
    ):
        raise ValueError(
            "There must be a shard that is not vacant, and all weights positive."
        )
    if len({shard.number for shard in shards}) < len(shards):
        raise ValueError("Two shards have the same number.")
    key_hash = xxhash64(key)

    def base_score(node: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key_hash, node["name"]), 11) + 1
        ) / 2.0**53
        return -log(uniform) / node["weight"]

    def score_nodes(nodes: Column, levels: int) -> Column:
        return transform(
            nodes, lambda node: base_score(node) + vacancy_penalty(node, levels)
        )

    def vacancy_penalty(node: Column, levels: int) -> Column:
        if levels == 1:
            return when(node["has_vacancy"], math.inf).otherwise(0.0)
        children = node["children"]
        penalty = array_min(score_nodes(children, levels - 1)) - array_min(
            transform(children, base_score)
        )
        return when(node["has_vacancy"], penalty).otherwise(0.0)

    def select_shard(nodes: Column, levels: int) -> Column:
        indexed_scores = transform(
            score_nodes(nodes, levels), lambda score, i: struct(score, i.alias("at"))
        )
        best_node = nodes[array_min(indexed_scores)["at"]]
        if levels == 1:
            return best_node["number"]
        return frames.evaluate_once(
            best_node, lambda node: select_shard(node["children"], levels - 1)
        )

    return select_shard(
        from_json(
            lit(json.dumps(_build_shard_tree(shards))), _tree_schema(_TREE_DEPTH)
        ),
        _TREE_DEPTH,
    )


def assign_shards(docs: DataFrame, shards: Sequence[Shard]) -> DataFrame:
    """Return a manifest of each row's ``doc_id``, ``size``, ``checksum``, ``shard`` and ``slot``.

    The shard depends only on the ID. Slots are consecutive from 0 within each shard, ordered by ID
    and content. ``size`` is the stored record size and ``checksum`` is the CRC-32 of the text; both
    use UTF-8 and treat null text as empty. Rows with the same ID, including null, share a shard but
    get distinct slots. Other columns are ignored, and empty input produces empty output. Texts can
    be any length and are never shuffled.
    """
    text_bytes = frames.text_or_empty().cast("binary")
    records = docs.select(
        frames.doc_id(),
        (length(text_bytes).cast("bigint") + RECORD_HEADER_BYTES).alias("size"),
        crc32(text_bytes).alias("checksum"),
        shard_for_key(frames.doc_id(), shards).alias("shard"),
    )
    sort_cols = ["doc_id", "size", "checksum", "row"]
    return frames.with_rank(
        frames.with_unique_id(records, "row"), "shard", sort_cols, "slot"
    ).drop("row")


def write_shards(docs: DataFrame, shards: Sequence[Shard], output_dir: str) -> None:
    """Write ``docs`` to a new ``output_dir`` as Parquet, partitioned by shard (``shard=N``).

    Any existing ``shard`` column is replaced. Large shards are split across multiple write tasks.
    """
    sharded = docs.withColumn("shard", shard_for_key(frames.doc_id(), shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)


def _build_shard_tree(shards: Sequence[Shard], depth: int = 1) -> list[dict]:
    """Build the tree nodes at ``depth`` from sorted shards, naming each node by its full path."""
    nodes = []
    for path, subtree_shards in groupby(shards, lambda shard: astuple(shard)[:depth]):
        subtree_shards = list(subtree_shards)
        node = {
            "name": "/".join(map(str, path)),
            "weight": math.fsum(shard.weight for shard in subtree_shards),
            "has_vacancy": any(shard.vacant for shard in subtree_shards),
        }
        extra_field = (
            {"number": path[-1]}
            if depth == _TREE_DEPTH
            else {"children": _build_shard_tree(subtree_shards, depth + 1)}
        )
        nodes.append(node | extra_field)
    return nodes


def _tree_schema(levels: int) -> str:
    extra_field = (
        "number: int" if levels == 1 else f"children: {_tree_schema(levels - 1)}"
    )
    return f"array<struct<name: string, weight: double, has_vacancy: boolean, {extra_field}>>"
