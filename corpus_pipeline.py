"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All but
the last preserve the input columns. See each stage's underlying operator for how it handles nulls,
duplicate rows, extra columns and empty tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyworks.llm.contamination import decontaminate
from tallyworks.llm.frames import materialize_to_parquet
from tallyworks.llm.language import filter_by_language, train_language_model
from tallyworks.llm.packing import LAYOUT_COLUMNS, pack_sequences
from tallyworks.llm.queries import PACKING_TOKENIZER
from tallyworks.llm.secrets import SecretScanCache
from tallyworks.llm.simhash import drop_near_duplicates
from tallyworks.llm.tables import read_documents, read_table
from tallyworks.llm.tokenizing import SharedTokenizer
from tallyworks.session import build_session, new_work_dir


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or are not predominantly in one labelled language."""
    return filter_by_language(docs, train_language_model(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates with SimHash, keeping the first document in each cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact each secret with a placeholder, preserving the surrounding text."""
    return SecretScanCache(spark, new_work_dir(spark, "secret-ledger")).redact(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token IDs and its position in a training sequence."""
    packed = pack_sequences(docs, SharedTokenizer(spark, *PACKING_TOKENIZER))
    return packed.pieces().select(*LAYOUT_COLUMNS, "ids")


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the stored documents, materializing each stage's output to Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Turn a folder's documents into packed token ids."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(
        options.output, compression="zstd"
    )


if __name__ == "__main__":
    main()
