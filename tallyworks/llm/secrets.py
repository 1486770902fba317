"""Incremental secret detection and redaction, backed by a cache of scan results.

Document histories consist mostly of duplicate texts, so each revision is identified by the SHA-256
of its text (the ``blob`` column). The cache records which rule versions each blob has been scanned
with, along with the findings. A run scans only the uncached (blob, rule version) pairs, then joins
the findings back to every row with that blob.

Implemented entirely in Spark SQL: no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_agg,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    floor,
    greatest,
    inline,
    inline_outer,
    isnull,
    length,
    lit,
    regexp_extract_all,
    rlike,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallyworks.llm import frames
from tallyworks.llm.secret_rules import RULES, SecretRule
from tallyworks.session import materialize
from tallyworks.sources import files

PLACEHOLDER = "[REDACTED]"

_BLOCK_SIZE_CHARS = 128
_FINDING_SCHEMA = "struct<start: bigint, end: bigint, secret_start: bigint, kind: string, version: string>"
_ENTRY_SCHEMA = (
    f"blob string, versions array<string>, findings array<{_FINDING_SCHEMA}>"
)


class SecretScanCache:
    """A cache of scan results, stored as an append-only Parquet table at ``location``.

    Each entry holds a blob, the rule versions it was scanned with and their findings. Secret values
    are never stored. Entries are valid independently of one another, so interrupted or repeated
    runs are safe.
    """

    def __init__(
        self, spark: SparkSession, location: str, rules: Sequence[SecretRule] = RULES
    ):
        if not rules:
            raise ValueError("A scan needs at least one rule.")
        self._spark = spark
        self._location = location
        self._rules = list(dict.fromkeys(rules))
        self._versions = lit([rule.version for rule in self._rules])

    def scan(
        self, docs: DataFrame, keep_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return each row's ``keep_cols`` (e.g. path and revision) and its ``findings``.

        A finding contains the rule's ``kind``, the match's ``start`` and exclusive ``end`` in code
        points, and ``secret_start``, the offset at which the secret itself begins. Findings are
        sorted by start, then by rule order. Texts are never truncated; null and empty texts have no
        findings. Rows with null IDs and duplicate rows are preserved, other columns are ignored,
        and empty input produces empty output.
        """
        return self._with_findings(docs).select(
            *(col("row")[name].alias(name) for name in keep_cols), "findings"
        )

    def redact(self, docs: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
        """Replace each secret in ``text`` with ``placeholder``, preserving all rows and columns.

        Overlapping or adjacent secrets are merged into one placeholder. Null texts and texts
        without secrets are unchanged. If present, ``n_chars`` is recomputed for redacted rows.
        """
        redacted_row = col("row").withField("text", col("clean"))
        if length_type := dict(docs.dtypes).get("n_chars"):
            redacted_row = redacted_row.withField(
                "n_chars", length("clean").cast(length_type)
            )
        has_secrets = size("findings") > 0
        redacted_text = _redact_findings(col("row.text"), col("findings"), placeholder)
        return (
            self._with_findings(docs)
            .withColumn("clean", when(has_secrets, redacted_text))
            .select(when(has_secrets, redacted_row).otherwise(col("row")).alias("row"))
            .select("row.*")
        )

    def update(self, docs: DataFrame) -> None:
        """Scan the uncached (blob, rule version) pairs in ``docs`` and append the results."""
        blobs = docs.select(_content_hash(), frames.text_or_empty())
        if files.exists(self._spark, self._location):
            pending = materialize(self._pending(blobs.select("blob")))
            if frames.fits_broadcast(pending, size("versions") * 24 + 128):
                # Broadcast the small pending set to filter out cached texts before the shuffle.
                unscanned = blobs.join(broadcast(pending), "blob").dropDuplicates(
                    ["blob"]
                )
            else:
                unscanned = blobs.dropDuplicates(["blob"]).join(pending, "blob")
        else:
            unscanned = blobs.dropDuplicates(["blob"]).withColumn(
                "versions", self._versions
            )
        self._scanned(unscanned).write.parquet(self._location, mode="append")

    def entries(self) -> DataFrame:
        """Read the cache: ``blob``, the rule ``versions`` applied in one run, and ``findings``."""
        return self._spark.read.schema(_ENTRY_SCHEMA).parquet(self._location)

    def _pending(self, blobs: DataFrame) -> DataFrame:
        """Return the ``blobs`` that need scanning, each with its missing rule ``versions``."""
        cached = self.entries().select("blob", "versions")
        return (
            cached.unionByName(blobs, allowMissingColumns=True)
            .groupBy("blob")
            .agg(
                bool_or(isnull("versions")).alias("is_wanted"),
                flatten(collect_set("versions")).alias("seen"),
            )
            .filter("is_wanted")
            .select("blob", array_except(self._versions, "seen").alias("versions"))
            .filter(size("versions") > 0)
        )

    def _scanned(self, unscanned: DataFrame) -> DataFrame:
        """Build cache entries for deduplicated blobs, preserving their partitioning.

        Spark does not report match offsets. The matches and the gaps between them cover the whole
        text, so the offsets are derived from a running sum of their lengths.
        """
        matches = flatten(
            array_compact(array(*map(_match_and_gap_lengths, self._rules)))
        )
        offset_window = Window.partitionBy("blob", "version").orderBy("position")
        end = col("end")
        finding = struct(
            (end - col("length")).alias("start"),
            end,
            (end - col("secret_length")).alias("secret_start"),
            "kind",
            "version",
        )
        return (
            unscanned.select("blob", "versions", inline_outer(matches))
            .withColumn("end", F.sum(col("gap") + col("length")).over(offset_window))
            .groupBy("blob", "versions")
            .agg(array_agg(when(col("is_long_enough"), finding)).alias("findings"))
        )

    def _with_findings(self, docs: DataFrame) -> DataFrame:
        """Update the cache and return each input ``row`` with the current rules' ``findings``."""
        self.update(docs)
        rule_order = array_position(self._versions, col("version")).alias("rule_order")
        finding = struct("start", rule_order, "end", "secret_start", "kind")
        sorted_findings = transform(
            sort_array(collect_set(finding)), lambda x: x.dropFields("rule_order")
        )
        blob_findings = materialize(
            self.entries()
            .select("blob", inline("findings"))
            .filter(array_contains(self._versions, col("version")))
            .groupBy("blob")
            .agg(sorted_findings.alias("findings"))
        )
        row_bytes = size("findings") * 64 + 128
        joined = frames.join_lookup(
            frames.nest_row(docs, _content_hash()),
            blob_findings,
            "blob",
            "left",
            row_bytes,
        )
        return joined.select("row", coalesce("findings", array()).alias("findings"))


def _content_hash() -> Column:
    return sha2(frames.text_or_empty(), 256).alias("blob")


def _match_and_gap_lengths(rule: SecretRule) -> Column:
    """Return the length of each match in ``text`` and its preceding gap, if the rule is pending."""
    pattern = lit(rule.pattern)
    should_scan = array_contains("versions", rule.version) & col("text").contains(
        rule.marker
    )
    parts = arrays_zip(
        split("text", rule.pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )

    def compute_lengths(part: Column) -> Column:
        return struct(
            lit(rule.kind).alias("kind"),
            lit(rule.version).alias("version"),
            length(part["gap"]).alias("gap"),
            length(part["match"]).alias("length"),
            length(part["secret"]).alias("secret_length"),
            (length(part["secret"]) >= rule.min_length).alias("is_long_enough"),
        )

    indexed_lengths = transform(
        parts, lambda part, i: compute_lengths(part).withField("position", i)
    )
    return when(should_scan & rlike("text", pattern), indexed_lengths)


def _redact_findings(text: Column, findings: Column, placeholder: str) -> Column:
    """Redact ``text`` by joining the substrings outside all secrets with the placeholder.

    With start and end offsets sorted independently, such a substring occurs wherever an end
    precedes the next start.
    """
    gaps = arrays_zip(
        array_prepend(sort_array(findings["end"]), -1).alias("start"),
        concat(sort_array(findings["secret_start"]), array(length(text) + 1)).alias(
            "end"
        ),
    )

    def extract_gap_text(blocks: Column, gap: Column) -> Column:
        start = greatest(gap["start"], lit(0))
        first_block, last_block = (
            floor(offset / _BLOCK_SIZE_CHARS) for offset in (start, gap["end"])
        )
        enclosing_text = array_join(
            F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
        )
        gap_text = enclosing_text.substr(
            start % _BLOCK_SIZE_CHARS + 1, gap["end"] - start
        )
        return when(gap["start"] < gap["end"], gap_text)

    # substr scans from the start of the string, so split the text into blocks to keep scans short.
    return frames.evaluate_once(
        regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_SIZE_CHARS}}}"), 0),
        lambda blocks: array_join(
            transform(gaps, lambda gap: extract_gap_text(blocks, gap)), placeholder
        ),
    )
