"""Tests for the physical plan properties that determine whether a query scales to large tables."""

import re

import pytest

from tallyworks.commerce import buyers, catalogue, fulfillment, revenue
from tallyworks.commerce import queries as commerce
from tallyworks.commerce.orders import sales
from tallyworks.commerce.report import COMMERCE_REPORT
from tallyworks.operators import joins
from tallyworks.plans import report
from tallyworks.players import queries as players
from tallyworks.pricing import queries as pricing
from tallyworks.restaurants import queries as restaurants
from tallyworks.supply import queries as supply
from tests.support import frame, temporary_settings, collect_tuples, values


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Simulate large tables by lowering the hot key threshold and disabling auto-broadcast."""
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 2_000)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def get_final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    ("query", "pushed", "unread"),
    [
        (restaurants.filtered, "EqualTo(city,Quelmora)", "address"),
        (
            pricing.filtered_products,
            "LessThanOrEqual(retail_price,1000.0)",
            "description",
        ),
        (
            pricing.filtered_products,
            "StringContains(product_category_tree,Apparel)",
            "listing_id",
        ),
        (
            supply.filtered_late_shipments,
            "EqualTo(category_name,Trail Gear)",
            "order_date",
        ),
        (players.filtered_scouting, "GreaterThanOrEqual(potential,70)", "dribbling"),
        (
            commerce.top_customers_by_ltv,
            "EqualTo(order_status,delivered)",
            "customer_city",
        ),
    ],
)
def test_top_n_queries_push_down_filters_and_avoid_global_sort(
    spark, warehouse, capsys, query, pushed, unread
):
    query(spark, warehouse).explain("formatted")
    plan = capsys.readouterr().out
    assert pushed in plan and unread not in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "query",
    [
        supply.rfm_analysis,
        supply.approx_rfm,
        players.standardize,
        players.value_residuals,
    ],
)
def test_row_scoring_avoids_windows_joins_and_python_udfs(
    spark, warehouse, capsys, query
):
    query(spark, warehouse).explain()
    assert not re.search("Window|Join|Cartesian|Python|Arrow", capsys.readouterr().out)


def test_shortlist_applies_window_group_limit_before_shuffle(spark, warehouse, capsys):
    plan = get_final_plan(players.scouting_shortlist(spark, warehouse), capsys)
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_correlations_use_whole_stage_codegen(spark, warehouse, capsys):
    plan = get_final_plan(
        players.attribute_value_correlations(spark, warehouse), capsys
    )
    assert len(re.findall(r"\*\(\d\) HashAggregate", plan)) == 2


def test_percentiles_sort_only_reported_categories_and_push_down_block_filter(
    spark, warehouse, capsys
):
    percentiles_df = pricing.category_price_percentiles(spark, warehouse)
    sorted_df = spark.read.parquet(*percentiles_df.inputFiles())
    assert set(values(sorted_df, "category")) == set(values(percentiles_df, "category"))
    assert re.search(
        r"PushedFilters: .*(In|EqualTo)\(_block", get_final_plan(percentiles_df, capsys)
    )


def test_standalone_fulfillment_summary_has_no_joins(
    spark, warehouse, capsys, monkeypatch
):
    monkeypatch.setattr(report, "write_result", lambda df, *_: df)
    results = COMMERCE_REPORT.run(
        spark, warehouse, "unused", analysis="order_fulfillment_summary"
    )
    assert "Join" not in get_final_plan(results["order_fulfillment_summary"], capsys)


def generate_shop_df(spark, num_rows, **column_exprs):
    return spark.range(0, num_rows, numPartitions=8).selectExpr(
        *(f"{expression} AS {name}" for name, expression in column_exprs.items())
    )


def hot(remainder: int) -> str:
    """Return a SQL expression for a skewed key where a third of the rows share one value."""
    return f"string(if(id % 3 = {remainder}, 0, id))"


@pytest.mark.parametrize(
    "analysis",
    [
        buyers.monthly_cohort_retention,
        fulfillment.regional_fulfillment,
        buyers.customer_value,
        revenue.kpi_summary,
    ],
)
def test_skewed_customer_id_join_is_salted(spark, as_if_huge, capsys, analysis):
    timestamp_expr = "timestamp_seconds(hash(id))"
    orders_df = generate_shop_df(
        spark,
        30_000,
        order_id="string(id)",
        customer_id=hot(0),
        order_status="'delivered'",
        order_purchase_timestamp=timestamp_expr,
        order_delivered_customer_date="timestamp_seconds(hash(-id))",
        order_estimated_delivery_date=timestamp_expr,
    )
    unique_id_expr = "string(id)"
    customers_df = generate_shop_df(
        spark,
        30_000,
        customer_id=unique_id_expr,
        customer_unique_id=hot(1),
        customer_state="'S'",
    )
    payments_df = generate_shop_df(
        spark, 30_000, order_id=unique_id_expr, payment_value="hash(id) / 100"
    )
    plan = get_final_plan(analysis(sales(orders_df, customers_df, payments_df)), capsys)
    assert re.search(r"Join \[customer_id#\d+, _salt.*Inner", plan)
    keeps_unpaid_orders = analysis is buyers.customer_value
    assert ("LeftOuter" in plan) == keeps_unpaid_orders


@pytest.fixture(scope="module")
def skewed_sales(spark):
    """One product has a third of the items; one order has a third of both items and reviews."""
    return (
        generate_shop_df(
            spark, 60_000, order_id=hot(1), product_id=hot(0), price="hash(id) / 100"
        ),
        generate_shop_df(
            spark,
            60_000,
            product_id="string(id)",
            product_category_name="string(id % 2)",
        ),
        frame(
            spark,
            "product_category_name string, product_category_name_english string",
            [],
        ),
        generate_shop_df(spark, 60_000, order_id=hot(2), review_score="id % 5"),
    )


def test_top_categories_salts_product_join_and_avoids_order_fan_out(
    as_if_huge, capsys, skewed_sales
):
    categories_df = catalogue.top_categories(*skewed_sales)
    assert re.search(
        r"Join \[product_id#\d+, _salt", get_final_plan(categories_df, capsys)
    )
    assert sum(row[2] for row in collect_tuples(categories_df)) > 20_000 * 20_000


def test_filtered_products_salts_skewed_product_and_order_joins(
    as_if_huge, capsys, skewed_sales
):
    plan = get_final_plan(
        catalogue.filtered_products(*skewed_sales, category="0"), capsys
    )
    assert re.search(r"Join \[product_id#\d+, _salt", plan)
    assert re.search(r"Join \[order_id#\d+, _salt", plan)
