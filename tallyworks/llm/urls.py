"""URL allow/block filtering by host and path, implemented as a sort-merge range join.

A rule's key is its host with the labels reversed, followed by its path: ``net.example#/en/``. All
keys with that prefix form one interval, and these intervals nest. Each page is looked up by its
host and its parent domains. Rules and lookup keys are globally sorted together, and each partition
is scanned once while maintaining a stack of the rules whose intervals are open.

Neither table has to fit in memory. The sort also handles skew: a host, or even a single URL, with
a large share of the pages or rules is split across partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    size,
    spark_partition_id,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from tallyworks.llm import frames
from tallyworks.session import materialize

ALLOW = "allow"
BLOCK = "block"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Pairs like ``("block", "example.com/de/")`` as ``host``, ``path`` and ``action``."""
    rows = [(*rule.partition("/"), action) for action, rule in rules]
    columns = {
        "host": [host for host, *_ in rows],
        "path": [slash + rest for _, slash, rest, _ in rows],
        "action": [action for *_, action in rows],
    }
    return spark.createDataFrame(
        pa.table(columns), "host string, path string, action string"
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, *, default: str = ALLOW
) -> DataFrame:
    """Match each page's ``url`` against the allow and block rules.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``deciding_rule`` per row.

    The host follows the first ``://`` of the ``url`` and is ASCII-lowercased. The path follows the
    host, up to any ``?`` or ``#``. A rule matches its host and all subdomains if its path is a
    prefix of the page's. ``rule`` is the longest match; ties prefer the longer host, then blocking.

    If no rule matches the raw URL, its canonical form is tried: no credentials, port or trailing
    dot, and ``/`` for an empty path. ``deciding_rule`` is the rule that determined the verdict,
    from either form. If there is none, the verdict is ``default``.

    A null URL or one without ``://`` has an empty host and path and matches no rule. Rules without
    a host are ignored, a null path is treated as empty, and any action but ``allow`` blocks. Null
    ids and duplicate rows are preserved, other columns are ignored, and empty input gives empty
    output.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default verdict is {ALLOW!r} or {BLOCK!r}.")
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_PATH_PATTERN, n) for n in (1, 2)
    )
    parsed_urls = pages.select(
        "page_id", frames.ascii_lower(host).alias("host"), path.alias("path")
    )
    parsed_urls = frames.with_unique_id(parsed_urls, "page")
    intervals = _build_rule_intervals(rules)

    merged = intervals.drop("depth").unionByName(
        _build_lookup_keys(parsed_urls, intervals), True
    )
    # Rules have a null page, so they sort before lookups with the same key.
    merged = materialize(
        merged.orderBy("key", "page").withColumn("part", spark_partition_id())
    )
    open_rules = pages.sparkSession.sparkContext.broadcast(
        _get_initial_rule_stacks(merged, intervals)
    )
    matches = merged.mapInArrow(
        partial(_match_longest_prefix, open_rules),
        "page bigint, as_written boolean, rule string, blocks boolean",
    )

    precedence = (
        "as_written",
        F.length("rule"),
        F.length(substring_index("rule", "/", 1)),
    )
    best_matches = matches.groupBy("page").agg(
        F.max(struct(*precedence, "blocks", "rule")).alias("best")
    )
    is_blocked = coalesce("best.blocks", lit(default == BLOCK))
    return parsed_urls.join(best_matches, "page", "left").select(
        "page_id",
        "host",
        "path",
        when(col("best.as_written"), col("best.rule")).alias("rule"),
        when(is_blocked, BLOCK).otherwise(ALLOW).alias("verdict"),
        col("best.rule").alias("deciding_rule"),
    )


def _reversed_host_labels(host: Column) -> Column:
    return reverse(split(host, r"\."))


def _key(labels: Column, path: Column) -> Column:
    """Build the sort key from reversed host labels and a path.

    Hosts never contain ``#``, so using it as a terminator stops ``net`` from matching ``network``.
    """
    return concat(array_join(labels, "."), lit("#"), path)


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Return one row per distinct ``rule`` with its ``key``, host ``depth`` and ``blocks`` flag."""
    host = frames.ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    return materialize(
        rules.filter(col("host") != "")
        .groupBy(
            _key(_reversed_host_labels(host), path).alias("key"),
            concat(host, path).alias("rule"),
            size(_reversed_host_labels(host)).alias("depth"),
        )
        .agg(bool_or(~col("action").eqNullSafe(ALLOW)).alias("blocks"))
    )


def _build_lookup_keys(parsed_urls: DataFrame, intervals: DataFrame) -> DataFrame:
    """Generate each page's lookup keys, only at the domain depths that have rules."""
    depths, max_key_length = intervals.agg(
        collect_set("depth"), F.max(F.length("key"))
    ).first()
    host, path = col("host"), col("path")
    canonical_host = regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")
    canonical_path = when(path == "", "/").otherwise(path)
    url_forms = array_distinct(
        array(
            struct(host, path),
            struct(canonical_host.alias("host"), canonical_path.alias("path")),
        )
    )
    labels = _reversed_host_labels(col("form.host"))
    key = _key(F.slice(labels, 1, col("depth")), col("form.path"))
    return (
        parsed_urls.select("page", posexplode(url_forms).alias("attempt", "form"))
        .withColumn("depth", explode(lit(depths).cast("array<int>")))
        .filter(col("depth") <= size(labels))
        # Truncate to the longest rule key, since later characters cannot affect a prefix match.
        .select(
            substring(key, 1, max_key_length or 0).alias("key"),
            "page",
            (col("attempt") == 0).alias("as_written"),
        )
    )


def _get_initial_rule_stacks(
    merged: DataFrame, intervals: DataFrame
) -> dict[int, list[tuple]]:
    """Return each partition's initial stack: the rules whose keys are prefixes of its first key.

    Each stack holds at most one rule per character of the longest rule key.
    """
    first_keys = merged.groupBy("part").agg(F.min("key").alias("first"))
    lengths = sequence(lit(1), F.length("first"))
    prefixes = transform(lengths, lambda length: left("first", length))
    prefix_rules = first_keys.select("part", explode(prefixes).alias("key")).join(
        intervals, "key"
    )
    stacks: dict[int, list[tuple]] = {}
    for partition_id, *rule in sorted(
        prefix_rules.select("part", "key", "rule", "blocks").collect()
    ):
        stacks.setdefault(partition_id, []).append(tuple(rule))
    return stacks


def _match_longest_prefix(
    open_rules: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Match each lookup in a sorted partition to the rule that is the longest prefix of its key."""
    stack = None
    for batch in filter(len, batches):
        if stack is None:
            stack = list(open_rules.value.get(batch["part"][0].as_py(), ()))
        matched_indices, matched_rules = [], []
        columns = (batch[name].to_pylist() for name in ("key", "rule", "blocks"))
        for index, (key, rule, blocks) in enumerate(zip(*columns)):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if rule is not None:
                stack.append((key, rule, blocks))
            elif stack:
                matched_indices.append(index)
                matched_rules.append(stack[-1])
        if matched_indices:
            _, rules, block_flags = zip(*matched_rules)
            lookups = batch.select(["page", "as_written"]).take(matched_indices)
            yield lookups.append_column("rule", pa.array(rules)).append_column(
                "blocks", pa.array(block_flags)
            )
