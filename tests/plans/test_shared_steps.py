"""Tests that a full report computes shared steps once and matches each standalone analysis."""

from collections import Counter
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyworks.commerce import catalogue
from tallyworks.commerce import tables as shop
from tallyworks.commerce.report import COMMERCE_REPORT
from tallyworks.operators import joins
from tallyworks.plans import report as plans
from tallyworks.plans.report import Step
from tallyworks.supply.report import SUPPLY_REPORT
from tallyworks.supply.tables import SUPPLY_ORDERS
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_records,
    collect_tuples,
)

JANUARY = datetime(2018, 1, 5, 9)
MARCH = datetime(2018, 3, 7, 9)

# Synthetic rows that intentionally include null, empty, duplicate and unmatched IDs.
EDGE_CASE_SHOP_ROWS = {
    shop.ORDERS.name: make_records(
        "order_id customer_id order_status order_purchase_timestamp order_delivered_customer_date",
        *[("twice", "a", "delivered", JANUARY, MARCH)] * 2,
        ("twice", "b", "canceled", JANUARY, None),
        ("later", "b", "delivered", MARCH, MARCH),
        ("undated", "a", "delivered", None, MARCH),
        ("bare", None, "delivered", MARCH, None),
        ("", "", None, MARCH, None),
        ("nameless", "c", "delivered", MARCH, None),
        *[(None, "gone", "delivered", JANUARY, None)] * 2,
    ),
    shop.CUSTOMERS.name: make_records(
        "customer_id customer_unique_id customer_state",
        *[
            ("a", "one", "SP"),
            ("b", "one", "RJ"),
            ("b", "two", None),
            ("c", None, "SP"),
        ],
        *[("", "", ""), (None, "three", "SP")],
    ),
    shop.ITEMS.name: make_records(
        "order_id product_id price",
        *[("twice", "p", 1.005), ("twice", "p", 1.005), ("twice", "r", None)],
        *[
            ("later", None, None),
            ("unlisted", "q", 3.0),
            (None, "p", 4.0),
            ("", "p", 5.0),
        ],
    ),
    shop.PAYMENTS.name: make_records(
        "order_id payment_value",
        *[("twice", 2.675)] * 2,
        *[
            ("later", 6.0),
            ("nameless", None),
            ("undated", 7.0),
            ("unlisted", 8.0),
            (None, 9.0),
        ],
    ),
    shop.REVIEWS.name: make_records(
        "order_id review_score",
        *[
            ("twice", 5),
            ("twice", None),
            ("unlisted", 2),
            ("only reviewed", 3),
            (None, 1),
        ],
    ),
    shop.PRODUCTS.name: make_records(
        "product_id product_category_name", ("p", "cama"), ("p", None), ("r", "cama")
    ),
}

# Synthetic rows with duplicate order lines, a region in two markets, and null or empty values.
EDGE_CASE_SUPPLY_ROWS = {
    SUPPLY_ORDERS.name: make_records(
        "shipping_mode order_region market late_delivery_risk days_for_shipping_real "
        "days_for_shipment_scheduled order_item_profit_ratio product_name category_name",
        *[("Air", "East", "A", 1, 5, 2, 0.1, "tent", "Camping")] * 30,
        *[("Air", "East", "B", None, 3, 2, None, "tent", None)] * 20,
        ("Air", None, "A", 1, None, 2, 3.2, None, "Rare"),
        (None, "", None, 1, 0, 4, -0.0005, "", ""),
        ("", "West", "A", 2, 1, None, None, "tent", "Camping"),
    )
}


def write_test_warehouse(warehouse_dir, tables, rows_by_table):
    """Write ``rows_by_table`` to a warehouse, adding an undeclared column to each table."""
    for table in tables:
        arrow_table = make_arrow_table(table, rows_by_table.get(table.name, []))
        extra_column = pa.array(["x"] * len(arrow_table), pa.string())
        pq.write_table(
            arrow_table.append_column(f"{table.name}.note", extra_column),
            table.path(str(warehouse_dir)),
        )
    return str(warehouse_dir)


def assert_reuse_preserves_results(spark, report, warehouse):
    standalone_steps = {
        name: Step(step.function, *step.inputs)
        for name, step in report.analyses.items()
    }
    expected = replace(report, analyses=standalone_steps).run(
        spark, warehouse, f"{warehouse}/separate"
    )
    results = report.run(spark, warehouse, f"{warehouse}/shared")
    for name, result_df in results.items():
        assert result_df.dtypes == expected[name].dtypes
        assert_same_rows(collect_tuples(result_df), collect_tuples(expected[name]))
    return results


@pytest.fixture
def readers(spark, monkeypatch):
    """Count the result writes and checkpoints that read each Parquet file or directory, by name."""
    read_counts = Counter()
    dataframe_cls = type(spark.range(0))

    def track_reads(action):
        def wrapper(df, *args):
            paths = map(Path, df.inputFiles())
            read_counts.update(
                {name for path in paths for name in (path.stem, path.parent.stem)}
            )
            return action(df, *args)

        return wrapper

    monkeypatch.setattr(plans, "write_result", track_reads(plans.write_result))
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", track_reads(dataframe_cls.checkpoint)
    )
    return read_counts


def test_commerce_report_aggregates_and_joins_orders_once(spark, tmp_path, readers):
    COMMERCE_REPORT.run(
        spark,
        write_test_warehouse(tmp_path, shop.SHOP_TABLES, EDGE_CASE_SHOP_ROWS),
        f"{tmp_path}/results",
    )
    assert readers["shop_orders"] == readers["order_items"] == 3
    assert (
        readers["shop_customers"]
        == readers["order_payments"]
        == readers["order_reviews"]
        == 2
    )
    assert readers["sales"] == 7


def test_shared_commerce_steps_preserve_null_duplicate_and_unmatched_ids(
    spark, tmp_path
):
    warehouse = write_test_warehouse(tmp_path, shop.SHOP_TABLES, EDGE_CASE_SHOP_ROWS)
    results = assert_reuse_preserves_results(spark, COMMERCE_REPORT, warehouse)
    expected_coverage = {
        ("orders_payments", 10, 2, 2, 3, 3),
        ("items_reviews", 7, 1, 2, 1, 3),
    }
    assert expected_coverage <= set(collect_tuples(results["join_coverage"]))
    assert (False, None, 2, 17.0, 7.0, 7.0) in collect_tuples(
        results["revenue_reconciliation"]
    )


def test_shared_commerce_steps_handle_empty_tables(spark, tmp_path):
    assert_reuse_preserves_results(
        spark, COMMERCE_REPORT, write_test_warehouse(tmp_path, shop.SHOP_TABLES, {})
    )


def test_shared_commerce_steps_handle_hot_keys(spark, tmp_path, monkeypatch):
    hot_keys = ["b", "p", "twice"]
    for module in (joins, catalogue):
        monkeypatch.setattr(
            module, "hot_keys_of", lambda _, keys: dict.fromkeys(keys, hot_keys)
        )
    warehouse = write_test_warehouse(tmp_path, shop.SHOP_TABLES, EDGE_CASE_SHOP_ROWS)
    assert_reuse_preserves_results(spark, COMMERCE_REPORT, warehouse)


def test_single_commerce_analysis_requires_only_its_input_tables(spark, tmp_path):
    warehouse = write_test_warehouse(
        tmp_path, [shop.ORDERS, shop.CUSTOMERS, shop.PAYMENTS], EDGE_CASE_SHOP_ROWS
    )
    results = COMMERCE_REPORT.run(
        spark, warehouse, f"{tmp_path}/results", analysis="kpi_summary"
    )
    assert collect_tuples(results["kpi_summary"]) == [(6, 2, 29.7, 4.95)]


def test_supply_report_aggregates_deliveries_and_products_once(
    spark, tmp_path, readers
):
    SUPPLY_REPORT.run(
        spark,
        write_test_warehouse(tmp_path, [SUPPLY_ORDERS], EDGE_CASE_SUPPLY_ROWS),
        f"{tmp_path}/results",
    )
    assert readers["supply_orders"] == 6


def test_shared_supply_steps_preserve_nulls_empty_strings_and_duplicates(
    spark, tmp_path
):
    warehouse = write_test_warehouse(tmp_path, [SUPPLY_ORDERS], EDGE_CASE_SUPPLY_ROWS)
    results = assert_reuse_preserves_results(spark, SUPPLY_REPORT, warehouse)
    expected_modes = [
        ("Air", 51, 31, 60.8, 2.2),
        (None, 1, 1, 100.0, -4.0),
        ("", 1, 0, 0.0, None),
    ]
    assert_same_rows(collect_tuples(results["late_shipment_by_mode"]), expected_modes)
    expected_markets = [
        ("A", 32, 3.1, 0.2, 2),
        ("B", 20, 100.0, None, 1),
        (None, 1, 0.0, -0.001, 1),
    ]
    assert_same_rows(collect_tuples(results["market_reliability"]), expected_markets)
    expected_audit = [
        ("Air", 50, 0, 20, 40.0),
        (None, 1, 1, 0, 100.0),
        ("", 0, 0, 0, None),
    ]
    assert_same_rows(collect_tuples(results["late_flag_audit"]), expected_audit)
    assert_same_rows(
        collect_tuples(results["shipping_mode_counts"]), [("Air", 51), ("", 1)]
    )
    assert_same_rows(
        collect_tuples(results["category_options"]),
        [("",), ("Camping",), ("Rare",), (None,)],
    )


def test_shared_supply_steps_handle_empty_table(spark, tmp_path):
    assert_reuse_preserves_results(
        spark, SUPPLY_REPORT, write_test_warehouse(tmp_path, [SUPPLY_ORDERS], {})
    )
