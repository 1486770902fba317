from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tallyworks.llm.frames import materialize_to_parquet
from tallyworks.llm.tables import read_table
from tests.llm.corpus import (
    load_reference_tokenizer,
    reference_token_bytes,
    read_stored_tuples,
    with_colliding_columns,
)
from tests.support import collect_tuples


def test_each_stage_handles_injected_rows_and_preserves_most_others(
    spark, tiny_warehouse
):
    sample = read_stored_tuples(tiny_warehouse, "documents", "text", "lang")
    words = " ".join(text for text, lang in sample if lang == "en").split()
    words = [word for word in words if word.isalpha()]
    unique_texts = [" ".join(words[start::89]) for start in range(6)]
    passage = read_stored_tuples(tiny_warehouse, "benchmark", "text")[2][0]
    # Synthetic test data; the password is not a real credential.
    injected_rows = [
        (1000, None),
        (1001, "12 34 !!"),
        (1002, unique_texts[0]),
        (1002, unique_texts[0]),
        (1003, unique_texts[0].replace(" ", "\n")),
        (1004, f"{unique_texts[1]} {passage} {unique_texts[2]}"),
        (1005, f"{unique_texts[3]} password=made-up-value"),
        (None, unique_texts[4]),
        (1006, f"{unique_texts[5]} " * 100),
    ]
    docs_df = read_table(spark, tiny_warehouse, "documents")
    injected_df = spark.createDataFrame(injected_rows, "doc_id bigint, text string")
    docs_df = with_colliding_columns(
        docs_df.unionByName(injected_df, allowMissingColumns=True)
    )
    input_dtypes, before, affected_ids = (
        docs_df.dtypes,
        Counter(collect_tuples(docs_df, "doc_id", "text")),
        {},
    )

    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_to_parquet(stage(spark, docs_df, tiny_warehouse), name)
        after = Counter(collect_tuples(docs_df, "doc_id", "text"))
        assert (
            docs_df.dtypes == input_dtypes
            and (before - after).total() < 0.1 * before.total()
        )
        affected_ids[name] = sorted(
            doc_id for doc_id, _ in before - after if doc_id >= 1000
        )
        before = after
    assert affected_ids == {
        "language_id": [1000, 1001],
        "near_dedup": [1002, 1003],
        "decontamination": [1004],
        "secret_scan": [1005],
    }
    assert (
        after[1002, unique_texts[0]]
        == after[1005, f"{unique_texts[3]} password=[REDACTED]"]
        == 1
    )

    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    packed = defaultdict(bytes)
    for chunk in (
        corpus_pipeline.packing(spark, docs_df, tiny_warehouse)
        .orderBy("start")
        .collect()
    ):
        packed[chunk.doc_id] += chunk.ids
    assert packed == {
        doc_id: reference_token_bytes(tokenizer, text, 1) for doc_id, text in after
    }


def test_pipeline_runs_on_empty_tables(spark, tiny_warehouse, tmp_path):
    for table in ("documents.parquet", "benchmark.parquet"):
        schema = pq.read_schema(Path(tiny_warehouse, table))
        pq.write_table(pa.Table.from_batches([], schema), tmp_path / table)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
