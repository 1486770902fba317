"""Entry points that run each corpus operator on a warehouse with its production settings.

Each query returns a compact summary with one row per document, page, vector or chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from tallyworks.llm import frames, license_rules, secret_rules
from tallyworks.llm.contamination import flag_contaminated
from tallyworks.llm.embeddings import find_near_duplicate_vectors
from tallyworks.llm.language import identify_language, train_language_model
from tallyworks.llm.licenses import scan_licenses
from tallyworks.llm.packing import LAYOUT_COLUMNS, pack_sequences
from tallyworks.llm.secrets import SecretScanCache
from tallyworks.llm.sharding import assign_shards, build_uniform_shards, shard_for_key
from tallyworks.llm.simhash import find_near_duplicates
from tallyworks.llm.tables import read_documents, read_table
from tallyworks.llm.token_files import read_token_files, write_token_files
from tallyworks.llm.tokenizing import SharedTokenizer
from tallyworks.llm.urls import ALLOW, BLOCK, apply_url_rules, build_rule_table
from tallyworks.session import new_work_dir

NUM_SHARDS = 24

URL_RULES = (
    (BLOCK, "net/"),
    (ALLOW, "example.net/en/"),
    (BLOCK, "example.com/de/"),
    (ALLOW, "org/fr/"),
)

# Vocabulary file and the EOS token id appended to each document.
STORAGE_TOKENIZER = ("word_bpe_49k.json", 2)
PACKING_TOKENIZER = ("byte_bpe_50k.json", 1)


def license_scan(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each document's license labels and the count and positions of base rule matches."""
    base_rule_ids = [
        license_rules.RULES.index(rule) for rule in license_rules.BASE_RULES
    ]
    base_detections = F.filter(
        "detections", lambda detection: detection["rule"].isin(base_rule_ids)
    )

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    scanned_df = scan_licenses(read_documents(spark, warehouse)).withColumn(
        "base", base_detections
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        format_labels(col("base.label")).alias("base_labels"),
        format_labels(concat("base.label", "labels")).alias("labels"),
        "score",
    )


def token_files(spark: SparkSession, warehouse: str) -> DataFrame:
    """Write documents as token files to shared storage, then read them back and checksum them."""
    output_dir = new_work_dir(spark, "token-files")
    tokenizer = SharedTokenizer(spark, *STORAGE_TOKENIZER)
    write_token_files(read_documents(spark, warehouse), tokenizer, output_dir)
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def benchmark_contamination(spark: SparkSession, warehouse: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report each one's longest match."""
    benchmark_df = read_table(spark, warehouse, "benchmark")
    return flag_contaminated(read_documents(spark, warehouse), benchmark_df)


def secret_scan(
    spark: SparkSession, warehouse: str, *, ledger: str | None = None
) -> DataFrame:
    """Return each document's findings as ``kind:start:end``, with base-rule counts and a hash.

    Pass a persistent cache directory as ``ledger`` to scan only changes since the last run.
    """
    base_kinds = [rule.kind for rule in secret_rules.BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_span(finding: Column) -> Column:
        return concat_ws(":", finding["kind"], finding["start"], finding["end"])

    def format_findings(findings: Column) -> Column:
        return array_join(transform(findings, format_span), ",")

    scan_cache = SecretScanCache(spark, ledger or new_work_dir(spark, "secret-ledger"))
    return scan_cache.scan(read_table(spark, warehouse, "documents")).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def url_filter(spark: SparkSession, warehouse: str) -> DataFrame:
    """Apply the crawl's allow/block rules to each page. Unmatched URLs are allowed by default."""
    return apply_url_rules(
        read_table(spark, warehouse, "pages"), build_rule_table(spark, URL_RULES)
    )


def embedding_dedup(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, and its duplicate cluster."""
    return find_near_duplicate_vectors(read_table(spark, warehouse, "embeddings"))


def sequence_packing(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    packed = pack_sequences(
        read_documents(spark, warehouse), SharedTokenizer(spark, *PACKING_TOKENIZER)
    )
    return packed.layout.select(*LAYOUT_COLUMNS)


def sharding(
    spark: SparkSession, warehouse: str, *, shards: int = NUM_SHARDS
) -> DataFrame:
    """Return each document's shard and slot, and its shard after adding one more shard.

    The ``law`` column names the sharding scheme, ``key``: assignment depends only on the id and
    the shard count, and adding a shard only moves rows to the new shard.
    """
    return assign_shards(
        read_table(spark, warehouse, "documents"), build_uniform_shards(shards)
    ).select(
        "doc_id",
        "size",
        col("checksum").alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key(frames.doc_id(), build_uniform_shards(shards + 1)).alias(
            "grown_shard"
        ),
    )


def simhash_dedup(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the first document id in its cluster."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    clustered_df = find_near_duplicates(read_documents(spark, warehouse))
    return clustered_df.select("doc_id", fingerprint_hex, "component_id")


def language_id(spark: SparkSession, warehouse: str) -> DataFrame:
    """Predict each document's language. A quarter of documents are ``held_out`` from training."""
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    model = train_language_model(
        read_table(spark, warehouse, "documents").filter(~is_held_out)
    )
    predictions_df = identify_language(read_documents(spark, warehouse), model)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
