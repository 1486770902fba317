import numpy as np

from tallyworks.supply import analyses, queries, segments
from tallyworks.supply.tables import SUPPLY_ORDERS
from tests.support import (
    assert_same_rows,
    make_records,
    run_sql,
    make_table_df,
    collect_tuples,
    values,
)

DELIVERY_COLUMNS = "shipping_mode late_delivery_risk days_for_shipping_real days_for_shipment_scheduled"
PURCHASE_COLUMNS = "order_customer_id order_date order_item_total"


def ledger(spark, columns, *rows):
    return make_table_df(spark, SUPPLY_ORDERS, make_records(columns, *rows))


def test_null_flag_is_not_late_and_early_shipments_reduce_average_delay(spark):
    rows = [("Air", 1, 5, 2), ("Air", None, 0, 4), ("Air", 0, None, 2), (None, 1, 1, 1)]
    by_mode_df = analyses.late_shipment_by_mode(ledger(spark, DELIVERY_COLUMNS, *rows))
    assert collect_tuples(by_mode_df) == [
        (None, 1, 1, 100.0, 0.0),
        ("Air", 3, 1, 33.3, -0.5),
    ]
    assert collect_tuples(analyses.overall_late_rate(by_mode_df)) == [(50.0, 2)]


def test_overall_rate_rounds_half_even_and_mode_rate_rounds_half_up(spark):
    orders_df = ledger(spark, "late_delivery_risk", (1,), *[(0,)] * 15)
    by_mode_df = analyses.late_shipment_by_mode(orders_df)
    assert values(by_mode_df, "late_pct") == [6.3]
    assert values(analyses.overall_late_rate(by_mode_df), "late_pct") == [6.2]


def test_late_rate_matrix_is_null_below_minimum_line_count(spark):
    rows = (
        [("East", "Air", 1)] * 50
        + [("East", "Sea", 1)] * 49
        + [("West", "Rail", 0)] * 50
    )
    orders_df = ledger(spark, "order_region shipping_mode late_delivery_risk", *rows)
    rates_df = analyses.late_shipment_by_region(orders_df)
    assert collect_tuples(
        analyses.late_rate_matrix(rates_df, modes=["Air", "Sea"])
    ) == [("East", 100.0, None)]
    all_modes_df = analyses.late_rate_matrix(rates_df)
    assert all_modes_df.columns == ["region", "air", "rail"]
    assert collect_tuples(all_modes_df) == [("East", 100.0, None), ("West", None, 0.0)]


def test_reorder_risk_uses_unrounded_means_and_assigns_quartiles_before_limit(spark):
    rows = [(f"P{n}", n + extra, 100) for n in range(8) for extra in (0, 0, 1)]
    orders_df = ledger(
        spark, "product_name order_item_quantity days_for_shipping_real", *rows
    )
    risk_df = analyses.reorder_risk_by_product(orders_df, min_lines=3, limit=3)
    expected = [("P7", 733.33, 1), ("P6", 633.33, 1), ("P5", 533.33, 2)]
    assert (
        collect_tuples(risk_df, "product_name", "replenishment_burden", "risk_quartile")
        == expected
    )


def test_rfm_scores_and_segment_summary(spark):
    orders_df = ledger(
        spark,
        PURCHASE_COLUMNS,
        (1, "1/1/2018 9:05", 10.0),
        (1, "01/01/2018 17:00", 0.005),
        (2, "1/5/2018 0:00", 10.01),
        (3, "1/2/2018 0:00", 30.0),
        (3, "1/9/2018 0:00", 30.0),
        (4, "1/11/2018 0:00", 20.0),
        (None, "pending", None),
    )
    rfm_df = segments.rfm_analysis(orders_df)
    assert collect_tuples(rfm_df) == [
        (3, 2, 2, 60.0, 2, 4, 3, 9, "Loyal"),
        (None, None, 0, None, 4, 1, 4, 9, "Loyal"),
        (4, 0, 1, 20.0, 3, 3, 2, 8, "Loyal"),
        (2, 6, 1, 10.01, 1, 2, 1, 4, "At Risk"),
        (1, 10, 1, 10.01, 1, 1, 1, 3, "Lost"),
    ]
    assert collect_tuples(segments.rfm_segment_summary(rfm_df)) == [
        ("Loyal", 3, 80.0, 40.0),
        ("At Risk", 1, 10.01, 10.01),
        ("Lost", 1, 10.01, 10.01),
    ]


def test_approx_rfm_splits_at_quartiles_and_scores_ties_equally(spark, warehouse):
    rfm_rows = collect_tuples(queries.approx_rfm(spark, warehouse))
    _, expected_metrics = run_sql(
        warehouse,
        """
        SELECT order_customer_id, max(max(day)) OVER () - max(day), count(DISTINCT day),
            sum(order_item_total::DECIMAL(18, 2))::DOUBLE
        FROM (SELECT *, try_strptime(order_date, '%m/%d/%Y %H:%M')::DATE AS day FROM supply_orders)
        WHERE order_customer_id + order_item_total IS NOT NULL AND day IS NOT NULL
        GROUP BY order_customer_id
        """,
    )
    assert_same_rows([row[:4] for row in rfm_rows], expected_metrics)

    recency, frequency, monetary, *scores = np.array([row[1:7] for row in rfm_rows]).T
    for metric, score in zip((-recency, frequency, monetary), scores):
        for quartile in (1, 2, 3):
            threshold = metric[score <= quartile].max()
            assert ((metric <= threshold) == (score <= quartile)).all()
            assert (metric < threshold).mean() <= quartile / 4 + 0.005
            assert (metric <= threshold).mean() >= quartile / 4 - 0.005
    for total, row in zip(sum(scores), rfm_rows):
        assert row[7] == ("Lost", "At Risk", "Loyal", "Champions")[int(total - 1) // 3]


def test_late_flag_audit_counts_flags_inconsistent_with_shipping_days(spark):
    rows = [(1, 5, 2), (1, 2, 2), (0, 3, 2), (None, 3, 2), (0, 1, 2), (1, None, 2)]
    orders_df = ledger(spark, DELIVERY_COLUMNS, *[("Air", *row) for row in rows])
    assert collect_tuples(analyses.late_flag_audit(orders_df)) == [
        ("Air", 5, 1, 2, 60.0)
    ]


def test_volume_consistency_counts_missing_months_as_zero(spark):
    steady_rows = [("Steady", f"{1 + n % 4}/1/2018 0:00") for n in range(42)]
    sparse_rows = [
        ("Gappy", "1/1/2018 0:00"),
        ("Gappy", "4/1/2018 0:00"),
        ("Undated", "pending"),
    ]
    stopped_rows = [("Stopped", "1/1/2018 0:00")] * 8
    orders_df = ledger(
        spark, "market order_date", *steady_rows, *sparse_rows, *stopped_rows
    )
    expected = [
        ("Steady", 4, 10.5, 4.8),
        ("Gappy", 4, 0.5, 100.0),
        ("Stopped", 4, 2.0, 173.2),
    ]
    assert collect_tuples(analyses.market_volume_consistency(orders_df)) == expected


def test_market_reliability_counts_non_null_regions_and_treats_null_flag_as_on_time(
    spark,
):
    rows = [("A", 1, 0.001, "x"), ("A", None, 0.002, "X"), ("A", 0, None, None)]
    columns = "market late_delivery_risk order_item_profit_ratio order_region"
    orders_df = ledger(
        spark, columns, *rows, (None, 0, None, None), *[("B", 1, -0.5, "x")] * 2
    )
    expected = [
        (None, 1, 100.0, None, 0),
        ("A", 3, 66.7, 0.002, 2),
        ("B", 2, 0.0, -0.5, 1),
    ]
    assert collect_tuples(analyses.market_reliability(orders_df)) == expected


def test_category_options_include_empty_string_and_null(spark):
    orders_df = ledger(spark, "category_name", ("a",), (None,), ("B",), ("",), ("a",))
    assert values(analyses.category_options(orders_df), "category") == [
        "",
        "B",
        "a",
        None,
    ]


def test_late_shipments_sort_by_delay_then_order_id_with_optional_category_filter(
    spark,
):
    rows = [
        (1, "A", 1, 3),
        (3, None, 1, 5),
        (2, "A", 1, 5),
        (4, "A", 0, 9),
        (5, "a", 1, None),
    ]
    columns = f"order_id category_name {DELIVERY_COLUMNS.removeprefix('shipping_mode')}"
    orders_df = ledger(spark, columns, *[(*row, 2) for row in rows])

    def get_late_order_ids(**kwargs):
        return values(analyses.filtered_late_shipments(orders_df, **kwargs), "order_id")

    assert get_late_order_ids(category=None) == [2, 3, 1, 5]
    assert get_late_order_ids(category="A") == [2, 1]
    assert get_late_order_ids(limit=1) == [2]
