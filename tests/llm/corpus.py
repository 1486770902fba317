"""Small test corpora and simple reference implementations for computing expected results."""

from __future__ import annotations

import os
import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallyworks.statements import read_statement
from tests.support import assert_same_rows, frame, collect_tuples

# Names that the operators use for their intermediate and output columns.
COLLIDING_COLUMN_NAMES = (
    "row row_key key blob findings clean fingerprint component_id component_key count shard slot "
    "ids start length score labels words host path rule verdict page node n_links kept bytes "
    "_salt _node _part _n odd.name"
).split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate a text of random words with very few repeats."""
    rng = random.Random(seed)
    lengths = (rng.randint(3, 8) for _ in range(num_words))
    return " ".join(
        "".join(rng.choices("ghiklmnoprstu", k=length)) for length in lengths
    )


# Synthetic test data: nulls, empty and very long texts, duplicate rows and duplicate ids.
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "One"),
    (5, "two WORDS"),
    (6, "ÉCOLE İstanbul Straße a\u00a0b e\u0301 日本語のテキスト 🙂\x00\x1f end\r\n"),
    (7, "1234 !!! 5678"),
    (8, generate_text(40, 8)),
    (8, generate_text(40, 8)),
    (8, generate_text(30, 9)),
    (None, generate_text(20, 10)),
    (None, generate_text(20, 11)),
    (None, None),
    (-(2**63), generate_text(60_000, 12)),
    (2**63 - 1, generate_text(40, 8)),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition ``(doc_id, text)`` DataFrame with extra, colliding column names."""
    return with_colliding_columns(
        frame(spark, "doc_id bigint, text string", rows)
    ).repartition(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in COLLIDING_COLUMN_NAMES})


def read_stored_tuples(warehouse: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{warehouse}/{table}.parquet", columns=list(columns))
    return list(zip(*map(pa.ChunkedArray.to_pylist, arrow_table.columns)))


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(collect_tuples(df, *columns))


def reference_component_ids(ids: Sequence, edges: Iterable[tuple[int, int]]) -> list:
    """Return the smallest non-null id in each node's connected component, using set unions."""
    components = [{node} for node in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            for node in components[right]:
                components[node] = components[left]
    return [
        min({ids[i] for i in component} - {None}, default=None)
        for component in components
    ]


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def reference_token_bytes(tokenizer: Tokenizer, text: str | None, eos_id: int) -> bytes:
    token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*token_ids, eos_id], "<u4").tobytes()


def assert_matches_statement(
    result_df: DataFrame, warehouse: str, table: str, name: str
) -> None:
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{warehouse}/{table}.parquet'")
        cursor = connection.execute(read_statement("llm", name))
        assert result_df.columns == [column[0] for column in cursor.description]
        assert_same_rows(collect_tuples(result_df), cursor.fetchall())
