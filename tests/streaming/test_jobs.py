"""Streaming jobs match their batch equivalents regardless of micro-batch boundaries or restarts."""

import os
import random
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import exp

from tallyworks.commerce import buyers, revenue
from tallyworks.commerce.orders import sales
from tallyworks.commerce.streams import start_cohort_retention, start_monthly_revenue
from tallyworks.commerce.tables import CUSTOMERS, ORDERS, PAYMENTS
from tallyworks.functions.dates import parse_month_first_date
from tallyworks.players import valuation
from tallyworks.players.streams import start_valuation, fit_and_save_value_model
from tallyworks.players.tables import PLAYERS
from tallyworks.pricing import spread
from tallyworks.pricing.streams import start_outlier_alerts, write_category_medians
from tallyworks.pricing.tables import LISTINGS
from tallyworks.sources import files
from tallyworks.streaming.jobs import IngestOptions
from tallyworks.streaming.store import VersionedTable, read_stream_table
from tallyworks.supply import analyses, segments
from tallyworks.supply import streams as supply_streams
from tallyworks.supply.ingest import SUPPLY_ORDERS_EXPORT
from tallyworks.supply.tables import DROPPED_COLUMNS, SUPPLY_ORDERS
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    export_csv,
    make_records,
    temporary_settings,
    collect_tuples,
    write_csv,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def run_with_crashes(spark, odd_warehouse, tmp_path, monkeypatch):
    """Run a job over full tables in three randomized micro-batches, injecting two crashes.

    The second batch fails once before its version is published and once just after, when it is
    committed to the table but not to the checkpoint.
    """
    original_publish = VersionedTable._publish
    pending_crashes = ["after", "before"]

    def publish_with_crash(table, version):
        crash_point = (
            pending_crashes.pop() if pending_crashes and version.batch_id == 1 else None
        )
        if crash_point != "before":
            original_publish(table, version)
        if crash_point:
            raise RuntimeError("simulated crash")

    def run(start, *streamed_tables, **static_sources):
        for table in streamed_tables:
            rows = pq.read_table(table.path(odd_warehouse))
            shuffled_indices = random.Random(table.name).sample(
                range(len(rows)), len(rows)
            )
            for batch_index in range(3):
                write_input_file(
                    tmp_path / table.name, rows.take(shuffled_indices[batch_index::3])
                )
        sources = {
            table.name: str(tmp_path / table.name) for table in streamed_tables
        } | static_sources
        location = str(tmp_path / "stream")
        options = IngestOptions(files_per_batch=1)
        while pending_crashes:
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                start(spark, location, options, **sources).awaitTermination()
        query = start(spark, location, options, **sources)
        query.awaitTermination()
        assert query.lastProgress.batchId == 2
        return read_stream_table(spark, location)

    monkeypatch.setattr(VersionedTable, "_publish", publish_with_crash)
    return run


def write_input_file(directory, rows: pa.Table):
    """Write a Parquet file atomically, as an upload would."""
    directory.mkdir(exist_ok=True)
    pq.write_table(rows, directory / "_uploading")
    (directory / "_uploading").rename(
        directory / f"{len(list(directory.iterdir())):03d}.parquet"
    )


def assert_same_table(actual, expected):
    assert actual.dtypes == expected.dtypes
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))
    assert not actual.isEmpty()


def test_order_lines(spark, odd_warehouse, run_with_crashes, tmp_path):
    actual = run_with_crashes(supply_streams.start_order_lines, SUPPLY_ORDERS)
    assert_same_table(actual, SUPPLY_ORDERS.read(spark, odd_warehouse).distinct())
    file_columns = [
        pq.read_schema(file).names
        for file in (tmp_path / "stream").rglob("part-*.parquet")
    ]
    assert file_columns and all(
        set(DROPPED_COLUMNS).isdisjoint(names) for names in file_columns
    )


def test_daily_late_rate(spark, odd_warehouse, run_with_crashes):
    order_day = parse_month_first_date("order_date").alias("order_day")
    order_lines = SUPPLY_ORDERS.read(spark, odd_warehouse)
    actual = run_with_crashes(supply_streams.start_daily_late_rate, SUPPLY_ORDERS)
    assert_same_table(
        actual,
        order_lines.groupBy(order_day, "shipping_mode").agg(
            *analyses.late_order_aggregates()
        ),
    )


def test_customer_totals(spark, odd_warehouse, run_with_crashes):
    order_lines = SUPPLY_ORDERS.read(spark, odd_warehouse)
    actual = run_with_crashes(supply_streams.start_customer_totals, SUPPLY_ORDERS)
    assert_same_table(
        actual, segments.customer_totals(segments.extract_purchases(order_lines))
    )


def test_monthly_revenue(spark, odd_warehouse, run_with_crashes):
    orders, payments = (
        table.read(spark, odd_warehouse) for table in (ORDERS, PAYMENTS)
    )
    monthly_revenue = revenue.monthly_revenue_growth(sales(orders, payments=payments))
    actual = run_with_crashes(start_monthly_revenue, ORDERS, PAYMENTS)
    assert_same_table(actual, monthly_revenue.select("month", "revenue", "order_count"))


def test_cohort_retention(spark, odd_warehouse, run_with_crashes):
    orders, customers = (
        table.read(spark, odd_warehouse) for table in (ORDERS, CUSTOMERS)
    )
    customers_path = CUSTOMERS.path(odd_warehouse)
    actual = run_with_crashes(
        start_cohort_retention, ORDERS, shop_customers=customers_path
    )
    assert_same_table(
        actual, buyers.monthly_cohort_retention(sales(orders, customers)).dropna()
    )


def test_outlier_alerts(spark, odd_warehouse, run_with_crashes, tmp_path):
    listings = LISTINGS.read(spark, odd_warehouse)
    medians_path = write_category_medians(listings, str(tmp_path))
    outliers = spread.outlier_listings(listings, spark.read.parquet(medians_path))
    actual = run_with_crashes(
        start_outlier_alerts, LISTINGS, category_medians=medians_path
    )
    assert_same_table(actual, outliers.drop("product_name", "brand").distinct())


def test_valuation(spark, odd_warehouse, run_with_crashes, tmp_path):
    players = PLAYERS.read(spark, odd_warehouse)
    model_path = fit_and_save_value_model(players, str(tmp_path))
    actual = run_with_crashes(start_valuation, PLAYERS, value_model=model_path)
    predictions = valuation.with_valuation(
        players, valuation.value_model(players)
    ).select(
        "player_id", exp("predicted_log_value").alias("predicted_value_eur"), "residual"
    )
    assert_same_table(actual, predictions.dropna(subset="predicted_value_eur"))
    assert actual.filter("residual IS NULL").count() > 0


def run_until_caught_up(spark, tmp_path, start, *streamed_tables, **static_sources):
    sources = {
        table.name: str(tmp_path / table.name) for table in streamed_tables
    } | static_sources
    start(spark, str(tmp_path / "stream"), **sources).awaitTermination()
    return read_stream_table(spark, str(tmp_path / "stream"))


def write_input_rows(tmp_path, table, columns, *rows):
    write_input_file(
        tmp_path / table.name, make_arrow_table(table, make_records(columns, *rows))
    )


def write_input_orders(tmp_path, **month_by_id):
    rows = [
        (order_id, order_id, "delivered", datetime(2017, month, 9))
        for order_id, month in month_by_id.items()
    ]
    write_input_rows(
        tmp_path,
        ORDERS,
        "order_id customer_id order_status order_purchase_timestamp",
        *rows,
    )


def test_order_is_counted_once_whichever_join_side_arrives_first(spark, tmp_path):
    def run_and_collect():
        return sorted(
            collect_tuples(
                run_until_caught_up(
                    spark, tmp_path, start_monthly_revenue, ORDERS, PAYMENTS
                )
            )
        )

    january = date(2017, 1, 1)
    march = date(2017, 3, 1)
    write_input_orders(tmp_path, early=3, unpaid=5)
    write_input_rows(
        tmp_path,
        PAYMENTS,
        "order_id payment_value",
        ("early", None),
        ("late", 0.1),
        ("x", 9.0),
    )
    assert run_and_collect() == [(march, None, 1)]
    write_input_orders(tmp_path, late=1)
    write_input_rows(
        tmp_path, PAYMENTS, "order_id payment_value", ("early", 5.0), ("late", 0.2)
    )
    assert run_and_collect() == [(january, 0.3, 1), (march, 5.0, 1)]


def test_late_arriving_order_reassigns_cohort_and_removes_empty_cohort_row(
    spark, tmp_path
):
    def run_and_collect():
        return sorted(
            collect_tuples(
                run_until_caught_up(
                    spark, tmp_path, start_cohort_retention, ORDERS, CUSTOMERS
                )
            )
        )

    write_input_rows(
        tmp_path,
        CUSTOMERS,
        "customer_id customer_unique_id",
        *[(key, "p") for key in "abc"],
    )
    write_input_orders(tmp_path, a=4)
    assert run_and_collect() == [(date(2017, 4, 1), 0, 1)]
    write_input_orders(tmp_path, b=1, c=4)
    assert run_and_collect() == [(date(2017, 1, 1), 0, 1), (date(2017, 1, 1), 3, 1)]


def test_alerts_are_deduplicated_by_listing_when_medians_change(spark, tmp_path):
    listings_by_median = {
        10.0: [(1, 101.0), (1, 101.0), (2, 100.0)],
        5.0: [(1, 101.0), (3, 250.0)],
    }
    for median, listings in listings_by_median.items():
        medians_path = tmp_path / f"medians-{median}"
        stats = {"category": ["A"], "product_count": [20], "median_price": [median]}
        write_input_file(medians_path, pa.table(stats))
        rows = [(*listing, "A") for listing in listings]
        write_input_rows(
            tmp_path, LISTINGS, "listing_id retail_price product_category_tree", *rows
        )
        static_sources = {"category_medians": str(medians_path)}
        alerts = run_until_caught_up(
            spark, tmp_path, start_outlier_alerts, LISTINGS, **static_sources
        )
    assert sorted(collect_tuples(alerts, "listing_id", "x_median")) == [
        (1, 10.1),
        (3, 50.0),
    ]


def test_new_file_with_old_modification_time_is_processed(spark, tmp_path):
    start = supply_streams.start_daily_late_rate
    write_input_rows(
        tmp_path, SUPPLY_ORDERS, "order_date late_delivery_risk", ("1/2/2016 3:04", 0)
    )
    run_until_caught_up(spark, tmp_path, start, SUPPLY_ORDERS)
    write_input_rows(
        tmp_path, SUPPLY_ORDERS, "order_date late_delivery_risk", ("1/2/2016 5:06", 1)
    )
    os.utime(tmp_path / SUPPLY_ORDERS.name / "001.parquet", (10**9, 10**9))
    rates = run_until_caught_up(spark, tmp_path, start, SUPPLY_ORDERS)
    assert collect_tuples(rates) == [(date(2016, 1, 2), None, 2, 1, 50.0)]


def test_csv_stream_matches_batch_load_and_rejects_missing_columns(
    spark, odd_warehouse, tmp_path
):
    source = export_csv(odd_warehouse, SUPPLY_ORDERS_EXPORT, tmp_path)
    location = str(tmp_path / "stream")
    start = partial(
        supply_streams.start_order_lines, spark, location, IngestOptions(1, csv=True)
    )
    start(supply_orders=source).awaitTermination()
    expected = SUPPLY_ORDERS_EXPORT.read(spark, source).distinct()
    assert_same_table(read_stream_table(spark, location), expected)

    write_csv(
        Path(source) / "narrow.csv", [list(SUPPLY_ORDERS_EXPORT.headers.values())[1:]]
    )
    with pytest.raises(StreamingQueryException, match="narrow.csv lacks the columns"):
        start(supply_orders=source).awaitTermination()


def test_hot_customer_key_in_later_batch_updates_one_state_row(spark, tmp_path):
    customers = [(str(n), f"p{n}") for n in range(5000)]
    write_input_rows(tmp_path, CUSTOMERS, "customer_id customer_unique_id", *customers)
    (tmp_path / ORDERS.name).mkdir()
    sources = {table.name: str(tmp_path / table.name) for table in (ORDERS, CUSTOMERS)}
    location = str(tmp_path / "stream")
    options = IngestOptions(interval="0 seconds", state_partitions=3)
    job = start_cohort_retention(spark, location, options, **sources)
    try:
        job.processAllAvailable()
        orders = [
            ("7", "delivered", datetime(2017, 1 + n % 2, 1)) for n in range(30_000)
        ]
        write_input_rows(
            tmp_path,
            ORDERS,
            "customer_id order_status order_purchase_timestamp",
            *orders,
        )
        job.processAllAvailable()
        batches = [
            progress
            for query in spark.streams.active
            for progress in query.recentProgress
        ]
    finally:
        job.stop()
    (state_operator,) = (
        progress.stateOperators[0]
        for progress in batches
        if progress.numInputRows == 30_000
    )
    assert (state_operator.numRowsUpdated, state_operator.numShufflePartitions) == (
        1,
        3,
    )
    january = date(2017, 1, 1)
    assert sorted(collect_tuples(read_stream_table(spark, location))) == [
        (january, 0, 1),
        (january, 1, 1),
    ]


def test_crash_after_intermediate_output_rename_preserves_state(
    spark, tmp_path, monkeypatch
):
    original_rename = files.rename

    def rename_then_crash(*args):
        original_rename(*args)
        monkeypatch.undo()
        raise RuntimeError("simulated crash")

    write_input_rows(
        tmp_path, CUSTOMERS, "customer_id customer_unique_id", ("a", "p"), ("b", "q")
    )
    write_input_orders(tmp_path, a=4)
    monkeypatch.setattr(files, "rename", rename_then_crash)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        run_until_caught_up(spark, tmp_path, start_cohort_retention, ORDERS, CUSTOMERS)
    write_input_orders(tmp_path, b=4)
    retention = run_until_caught_up(
        spark, tmp_path, start_cohort_retention, ORDERS, CUSTOMERS
    )
    assert collect_tuples(retention) == [(date(2017, 4, 1), 0, 2)]


def test_running_job_ingests_new_files_and_upserts_order_lines(spark, tmp_path):
    location = str(tmp_path / "stream")
    source = str(tmp_path / SUPPLY_ORDERS.name)
    write_input_rows(
        tmp_path, SUPPLY_ORDERS, "order_item_id market", (1, "old"), (2, "kept")
    )
    options = IngestOptions(interval="100 milliseconds")
    query = supply_streams.start_order_lines(
        spark, location, options, supply_orders=source
    )
    try:
        query.processAllAvailable()
        write_input_rows(tmp_path, SUPPLY_ORDERS, "order_item_id market", (1, "new"))
        query.processAllAvailable()
    finally:
        query.stop()
    actual = read_stream_table(spark, location)
    assert sorted(collect_tuples(actual, "order_item_id", "market")) == [
        (1, "new"),
        (2, "kept"),
    ]
