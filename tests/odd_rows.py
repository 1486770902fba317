"""Generate a copy of the sample tables with injected edge cases. Only key columns are left intact."""

from __future__ import annotations

import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import ALL_TABLES

# All of these values are synthetic, and many are intentionally malformed.
_TEXTS = [
    *(
        "",
        " ",
        "\t",
        "\N{NO-BREAK SPACE}x\N{NO-BREAK SPACE}",
        "\n",
        "a\r\nb",
        "end\r",
        "\x85",
    ),
    *('"', '""', "\\", '\\"', "a,b", ",,", "#hash", "<&>", "_x000D_", "007"),
    *("NA", " NA", "null", "None", "unknown", "region", "é", "\N{GRINNING FACE}", "￮"),
    *('[">>"]', '["a]>>b"]', '[[""]]', '["a>b>>>c"]'),
]
_TEXTS_BY_COLUMN = {
    "order_date": [
        *(
            "1/1/2017 9:5",
            "02/29/2016 00:00",
            "2/29/2017 1:00",
            "0/1/2017 1:00",
            "1/1/17 1:00",
        ),
        *(
            "1/1/2017 24:00",
            "1/1/2017 1:60",
            " 1/1/2017 1:00",
            "1/1/2017 1:00\n",
            "2017-01-01",
        ),
    ],
    "product_rating": [
        "1e2",
        "+.5",
        "-3.",
        " 4 ",
        "NaN",
        "inf",
        "4d",
        "1_0",
        "1e999",
        "\t4",
        ".",
    ],
}
_VALUES_BY_TYPE = {
    pa.string(): _TEXTS,
    pa.int64(): [0, 1, 2, -1, -7, 99, 150],
    pa.float64(): [0.0, -5.25, 1.005, 2.675, 0.001, 123.4567891, 1_000_000.125],
    pa.timestamp("us"): [
        datetime(1999, 12, 31, 23, 59, 59, 999999),
        datetime(2017, 3, 12, 2, 30),
        datetime(2030, 1, 1, 0, 0, 0, 1),
    ],
}

# Number of leading columns in each composite key. Other tables are keyed by their first column.
_KEY_LENGTHS = {"supply_orders": 2, "order_items": 2, "order_payments": 2}
_TABLES_WITH_DUPLICATES = {*_KEY_LENGTHS, "restaurants", "listings", "order_reviews"}
_SKEWED_COLUMNS = {
    "customer_id",
    "customer_unique_id",
    "product_id",
    "order_customer_id",
    "order_id",
}


def write_edge_case_warehouse(source_dir: str, target_dir: str) -> None:
    rng = random.Random(1)
    for table in ALL_TABLES:
        source_table = pq.read_table(table.path(source_dir))
        rows = source_table.to_pylist()
        key_columns = source_table.column_names[: _KEY_LENGTHS.get(table.name, 1)]
        mutated_by_key = {}
        for row in rows:
            mutated_by_key[tuple(row[name] for name in key_columns)] = row | {
                field.name: _mutate_value(
                    rng, field, row[field.name], rows[5][field.name]
                )
                for field in source_table.schema
                if field.name not in key_columns
            }
        rows = [
            mutated_by_key[tuple(row[name] for name in key_columns)] for row in rows
        ]
        if table.name in _TABLES_WITH_DUPLICATES:
            rows += [rows[7]] * (len(rows) // 2)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema), table.path(target_dir)
        )


def _mutate_value(rng: random.Random, field: pa.Field, value, hot_value):
    sample = rng.random()
    if sample < 0.04:
        return None
    if sample < 0.15:
        return rng.choice(
            _TEXTS_BY_COLUMN.get(field.name) or _VALUES_BY_TYPE[field.type]
        )
    return hot_value if sample < 0.5 and field.name in _SKEWED_COLUMNS else value
