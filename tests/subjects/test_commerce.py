from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, when

from tallyworks.commerce import (
    audit,
    buyers,
    catalogue,
    fulfillment,
    queries,
    revenue,
    tables,
)
from tallyworks.commerce.facts import order_facts
from tallyworks.commerce.orders import sales
from tests.support import (
    assert_same_rows,
    make_records,
    run_sql,
    make_table_df,
    collect_tuples,
    values,
)

OCTOBER = date(2016, 10, 1)
DECEMBER = date(2016, 12, 1)
JANUARY = date(2017, 1, 1)
FEBRUARY = date(2017, 2, 1)


@pytest.fixture(scope="module")
def orders(spark):
    ts = datetime.fromisoformat
    rows = make_records(
        " ".join(tables.ORDERS.columns),
        ("o1", "c1", "delivered", ts("2016-10-05"), None, None),
        ("o2", "c2", "delivered", ts("2016-12-31 23:00"), ts("2017-01-01 01:00"), None),
        (
            "o3",
            "c3",
            "delivered",
            ts("2017-01-01"),
            ts("2017-01-09 12:00"),
            ts("2017-01-09"),
        ),
        ("o4", "c4", "delivered", ts("2017-02-01"), ts("2017-02-04"), ts("2017-02-04")),
        ("o5", "c5", "delivered", ts("2017-02-02"), None, None),
        ("o6", "c6", "canceled", ts("2017-02-03"), ts("2017-09-09"), ts("2017-02-09")),
    )
    return make_table_df(spark, tables.ORDERS, rows)


@pytest.fixture(scope="module")
def customers(spark):
    customer_rows = [
        ("c1", "p1", "N"),
        ("c2", "p2", "N"),
        ("c3", "p2", "S"),
        ("c4", None, "S"),
    ]
    rows = make_records(
        "customer_id customer_unique_id customer_state",
        *customer_rows,
        ("c5", "p3", "S"),
    )
    return make_table_df(spark, tables.CUSTOMERS, rows)


@pytest.fixture(scope="module")
def payments(spark):
    """Payments where o1 has zero value, o5 is unpaid, and the last row has no matching order."""
    rows = make_records(
        "order_id payment_type payment_installments payment_value",
        ("o1", "voucher", 0, 0.0),
        ("o2", "card", 3, 40.0),
        ("o3", "card", 1, 25.0),
        ("o3", "card", 1, 25.0),
        ("o3", "voucher", 1, 10.0),
        ("o4", "card", None, 30.0),
        ("o6", "card", 2, 500.0),
        ("lost", "card", 2, 7.0),
    )
    return make_table_df(spark, tables.PAYMENTS, rows)


@pytest.fixture(scope="module")
def sold(orders, customers, payments):
    return sales(orders, customers, payments)


@pytest.fixture(scope="module")
def selling(spark):
    """Return the items, products, translations and reviews DataFrames. Order o2 has two reviews."""
    items = [
        ("o2", "bed", 10.0),
        ("o2", "bed", 20.0),
        ("o3", "bed", 5.0),
        ("o3", "odd", 8.0),
    ]
    items += [("o6", "bare", 1.0), ("o6", "gone", 99.0)]
    products = [("bed", "cama"), ("odd", "raro"), ("bare", None), ("unsold", "nulo")]
    translation_columns = " ".join(tables.TRANSLATIONS.columns)
    translations = [("cama", "linens"), ("nulo", None), ("extra", "unused")]
    reviews = [("o2", 5), ("o2", 2), ("o6", None), ("stray", 1), (None, 1)]
    return (
        make_table_df(
            spark, tables.ITEMS, make_records("order_id product_id price", *items)
        ),
        make_table_df(
            spark,
            tables.PRODUCTS,
            make_records("product_id product_category_name", *products),
        ),
        make_table_df(
            spark, tables.TRANSLATIONS, make_records(translation_columns, *translations)
        ),
        make_table_df(
            spark, tables.REVIEWS, make_records("order_id review_score", *reviews)
        ),
    )


def test_kpis_count_delivered_orders_with_payments(sold):
    assert collect_tuples(revenue.kpi_summary(sold)) == [(4, 2, 130.0, 32.5)]


def test_growth_skips_empty_months_and_is_null_after_zero_revenue(sold):
    assert collect_tuples(revenue.monthly_revenue_growth(sold)) == [
        (OCTOBER, 0.0, 1, 1, None, None),
        (DECEMBER, 40.0, 1, 1, 0.0, None),
        (JANUARY, 60.0, 1, 1, 40.0, 50.0),
        (FEBRUARY, 30.0, 1, 1, 60.0, -50.0),
    ]


def test_revenue_trend_keeps_previous_month_revenue_at_series_start(sold):
    trend = revenue.revenue_trend(revenue.monthly_revenue_growth(sold))
    assert sorted(collect_tuples(trend, "series", "month", "prev_month_revenue")) == [
        ("early", OCTOBER, None),
        ("early", DECEMBER, 0.0),
        ("growth", FEBRUARY, 60.0),
        ("revenue", JANUARY, 40.0),
        ("revenue", FEBRUARY, 60.0),
    ]


def test_order_with_two_payment_types_is_counted_under_both(payments):
    breakdown = revenue.payment_type_breakdown(payments)
    assert collect_tuples(breakdown) == [
        ("card", 5, 627.0, 1.8),
        ("voucher", 2, 10.0, 0.5),
    ]


def test_delivery_at_noon_on_estimated_date_is_late(sold):
    assert collect_tuples(fulfillment.order_fulfillment_summary(sold)) == [
        (4.0, 0.0, 33.33)
    ]
    by_state = fulfillment.regional_fulfillment(sold, min_orders=2)
    assert collect_tuples(by_state) == [("S", 2, 5.5, 50.0)]


def test_repeat_rate_groups_null_customer_ids_as_one_customer(sold):
    assert collect_tuples(buyers.repeat_purchase_rate(sold)) == [(4, 1, 25.0)]


def test_cohort_month_offset_handles_year_boundary(sold):
    cohorts = buyers.monthly_cohort_retention(sold)
    expected = [(OCTOBER, 0, 1), (DECEMBER, 0, 1), (DECEMBER, 1, 1), (FEBRUARY, 0, 1)]
    assert collect_tuples(cohorts) == expected
    assert collect_tuples(buyers.cohort_retention_matrix(cohorts)) == [
        ("2016-10-01", 100.0, None),
        ("2016-12-01", 100.0, 100.0),
        ("2017-02-01", 100.0, None),
    ]


def test_customer_is_split_by_state_only_in_ltv_ranking(sold):
    ranking = buyers.top_customers_by_ltv(sold, limit=2)
    assert collect_tuples(ranking) == [("p2", "S", 1, 60.0), ("p2", "N", 1, 40.0)]
    assert sorted(collect_tuples(buyers.customer_value(sold))) == [
        ("p1", 1, False, OCTOBER, date(2016, 10, 5), 0.0),
        ("p2", 2, True, DECEMBER, date(2017, 1, 1), 100.0),
        ("p3", 1, False, FEBRUARY, date(2017, 2, 2), None),
    ]


def test_top_categories_counts_item_once_per_order_review(selling):
    assert collect_tuples(catalogue.top_categories(*selling)) == [
        ("linens", 2, 5, 65.0, 13.0, 3.5),
        ("raro", 1, 1, 8.0, 8.0, None),
        ("unknown", 1, 1, 1.0, 1.0, None),
    ]


def test_product_explorer_does_not_label_null_category_as_unknown(selling):
    assert values(catalogue.filtered_products(*selling), "category") == [
        "linens",
        "raro",
        None,
    ]
    linens = catalogue.filtered_products(*selling, category="linens")
    assert collect_tuples(linens) == [("bed", "linens", 5, 65.0, 3.5)]
    options = catalogue.category_options(*selling[1:3])
    assert values(options, "category") == ["linens", "nulo", "raro"]


def test_reconciliation_includes_orphaned_order_ids(orders, payments, selling):
    expected = [
        (True, "delivered", 5, 130.0, 43.0, 73.0),
        (True, "canceled", 1, 500.0, 100.0, 100.0),
        (False, None, 1, 7.0, 0.0, 0.0),
    ]
    items, _, _, reviews = selling
    reconciled = audit.revenue_reconciliation(orders, items, payments, reviews)
    assert_same_rows(collect_tuples(reconciled), expected)


def test_customer_value_and_retention_matrix_overwrite_previous_output(
    spark, warehouse, tiny_warehouse, tmp_path
):
    for warehouse_dir in (warehouse, tiny_warehouse):
        customer_rows = collect_tuples(
            queries.customer_value(spark, warehouse_dir, output=str(tmp_path))
        )
        retention_rows = collect_tuples(
            queries.cohort_retention_matrix(spark, warehouse_dir, output=str(tmp_path))
        )
    assert (
        spark.read.parquet(str(tmp_path / "customer_value")).count()
        == len(customer_rows)
        < 300
    )
    matrix = spark.read.parquet(str(tmp_path / "cohort_retention_matrix"))
    assert set(values(matrix, "0")) == {100.0}
    assert len(retention_rows) == matrix.count() * (len(matrix.columns) - 1)


def test_approx_customer_counts_are_close_to_exact_counts(spark, any_warehouse):
    _, exact_counts = run_sql(
        any_warehouse,
        """
        SELECT DISTINCT
            date_trunc('month', order_purchase_timestamp)::DATE AS month,
            count(*) OVER (PARTITION BY month),
            count(DISTINCT customer_unique_id) OVER (PARTITION BY month),
            count(DISTINCT customer_unique_id) OVER (ORDER BY month)
        FROM shop_orders JOIN shop_customers USING (customer_id)
        WHERE order_status = 'delivered' AND month IS NOT NULL
        ORDER BY month
        """,
    )
    assert collect_tuples(queries.approx_monthly_customers(spark, any_warehouse)) == [
        (
            month,
            count,
            pytest.approx(monthly, rel=0.02),
            pytest.approx(to_date, rel=0.02),
        )
        for month, count, monthly, to_date in exact_counts
    ]


def test_approx_customer_counts_stay_accurate_at_high_cardinality(spark):
    """Fill the sketches with two months of 200,000 customers each, half of whom buy in both."""
    row_id = col("id")
    customer_orders = spark.range(400_000).select(
        row_id.cast("string").alias("customer_id"),
        when(row_id < 200_000, row_id)
        .otherwise(row_id - 100_000)
        .cast("string")
        .alias("customer_unique_id"),
        lit("delivered").alias("order_status"),
        when(row_id < 200_000, JANUARY)
        .otherwise(FEBRUARY)
        .alias("order_purchase_timestamp"),
    )
    estimates = buyers.approx_monthly_customers(
        sales(
            customer_orders.drop("customer_unique_id"),
            customer_orders.select("customer_id", "customer_unique_id"),
        )
    )
    assert values(estimates, "approx_customers_to_date") == pytest.approx(
        [2e5, 3e5], rel=0.02
    )


def test_revenue_is_new_in_first_purchase_month_and_returning_afterwards(sold):
    assert collect_tuples(buyers.new_vs_returning_revenue(sold)) == [
        (OCTOBER, 1, 0, 0.0, 0.0, None),
        (DECEMBER, 1, 0, 40.0, 0.0, 0.0),
        (JANUARY, 0, 1, 0.0, 60.0, 100.0),
        (FEBRUARY, 1, 0, 0.0, 0.0, None),
    ]


def test_order_facts_has_one_row_per_order_including_unmatched_orders(
    spark, orders, customers, payments
):
    items = make_records(
        "order_id price", ("o3", 5.0), ("o3", 5.0), ("o4", None), ("lost", 1.0)
    )
    reviews = make_records(
        "order_id review_score", ("o3", 2), ("o3", 5), ("o3", None), (None, 1)
    )
    items = make_table_df(spark, tables.ITEMS, items)
    reviews = make_table_df(spark, tables.REVIEWS, reviews)
    facts = order_facts(orders, customers, items, payments, reviews)
    assert sorted(collect_tuples(facts)) == [
        ("o1", "delivered", "p1", "N", OCTOBER, 1, 0.0, 0, None, 0, None, None, None),
        ("o2", "delivered", "p2", "N", DECEMBER, 1, 40.0, 0, None, 0, None, 1, False),
        ("o3", "delivered", "p2", "S", JANUARY, 3, 60.0, 2, 10.0, 3, 3.5, 8, True),
        ("o4", "delivered", None, "S", FEBRUARY, 1, 30.0, 1, None, 0, None, 3, False),
        ("o5", "delivered", "p3", "S", FEBRUARY, 0, None, 0, None, 0, None, None, None),
        ("o6", "canceled", None, None, FEBRUARY, 1, 500.0, 0, None, 0, None, 218, True),
    ]


def test_rerun_overwrites_default_output_directory(spark, tiny_warehouse):
    first_file, second_file = (
        queries.order_facts(spark, tiny_warehouse).inputFiles()[0] for _ in range(2)
    )
    assert (
        first_file != second_file
        and first_file.rpartition("/")[0] == second_file.rpartition("/")[0]
    )
