import numpy as np

from tallyworks.pricing import analyses, queries, spread
from tallyworks.pricing.tables import LISTINGS
from tests.support import make_records, make_table_df, collect_tuples, values


def make_listings_df(spark, *rows):
    """Build a listings DataFrame from (category, retail price, discounted price) tuples."""
    listing_rows = [
        (category and f'["{category} >> More"]', *prices) for category, *prices in rows
    ]
    columns = "product_category_tree retail_price discounted_price"
    return make_table_df(spark, LISTINGS, make_records(columns, *listing_rows))


def test_price_on_tier_boundary_falls_in_higher_tier(spark):
    prices = [
        (0, 0),
        (499.99, 499.99),
        (500, 250),
        (2000, 2500),
        (10000, 0),
        (None, 1),
        (1, None),
    ]
    tiers = analyses.price_tier_binning(
        make_listings_df(spark, *[("A", *pair) for pair in prices])
    )
    assert collect_tuples(tiers) == [
        ("1. Budget (<500)", 2, 250.0, 0.0),
        ("2. Mid (500-2000)", 1, 500.0, 50.0),
        ("3. Premium (2000-10000)", 1, 2000.0, -25.0),
        ("4. Luxury (10000+)", 1, 10000.0, 100.0),
    ]


def test_overview_averages_rounded_discounts_and_tiers_average_unrounded(spark):
    listings = make_listings_df(spark, ("A", 400, 399), ("A", 400, 399))
    assert values(analyses.category_overview(listings), "avg_discount_pct") == [0.3]
    assert values(analyses.price_tier_binning(listings), "avg_discount_pct") == [0.25]


def test_top_discounts_keep_all_ties_after_rounding(spark):
    rows = [
        ("A", 10000, discounted_price)
        for discounted_price in (1000, 4996, 4999, 5001, 5004, 6000)
    ]
    top_products = analyses.top_discounted_products(
        make_listings_df(spark, *rows, (None, 10, 20), ("B", 0, 0))
    )
    expected = [("A", 90.0), *[("A", 50.0)] * 4, (None, -100.0)]
    assert collect_tuples(top_products, "category", "discount_pct") == expected


def test_quartiles_are_interpolated_for_even_sized_category(spark):
    listings = make_listings_df(
        spark, *[("A", price, None) for price in (10, 20, 30, 100, 0, None)]
    )
    wide_df = spread.category_price_percentiles(
        spread.price_distribution(listings), min_listings=4
    )
    assert collect_tuples(wide_df) == [("A", 4, 40.0, 25.0, 17.5, 47.5, 90.0)]
    long_df = spread.price_quartiles_long(wide_df)
    assert collect_tuples(long_df) == [
        ("A", "q1", 17.5),
        ("A", "median_price", 25.0),
        ("A", "q3", 47.5),
    ]


def test_price_at_exactly_ten_times_median_is_not_an_outlier(spark):
    prices = [0.09] * 18 + [0.9, 0.91]
    rows = [(category, price, None) for category in ("A", None) for price in prices]
    listings = make_listings_df(
        spark, *rows, *[("Small", price, None) for price in prices[1:]]
    )
    distribution = spread.price_distribution(listings)
    medians = spread.category_medians(distribution)
    outliers = spread.outlier_listings(listings, medians)
    assert collect_tuples(outliers, "category", "retail_price", "x_median") == [
        ("A", 0.91, 10.1)
    ]
    assert collect_tuples(spread.outlier_impact(distribution, medians)) == [
        ("A", 20, 0.09, 1, 0.17, 0.13)
    ]


def test_rated_listing_count_includes_null_discounted_prices(spark):
    rows = [
        (100, 90, "1"),
        (100, 80, " 2 "),
        (100, None, "5"),
        (100, 1, "4,5"),
        (0, 0, "3"),
    ]
    columns = "retail_price discounted_price product_rating"
    listings = make_table_df(spark, LISTINGS, make_records(columns, *rows))
    assert collect_tuples(analyses.discount_vs_rating_correlation(listings)) == [
        (1.0, 3)
    ]
    assert collect_tuples(analyses.headline(listings)) == [(5, 0.8, 3, 1.0)]


def test_explorer_sorts_null_discounts_last_and_applies_zero_max_price(spark):
    listings = make_listings_df(
        spark, ("A", 0, 0), ("A", 10, 20), ("B", 10, 5), ("B", None, 5)
    )
    assert values(analyses.filtered_products(listings), "discount_pct") == [
        50.0,
        -100.0,
        None,
    ]
    assert values(
        analyses.filtered_products(listings, max_price=0), "retail_price"
    ) == [0.0]


def test_outlier_review_writes_all_outliers(spark, warehouse, tmp_path):
    impact = queries.outlier_review(spark, warehouse, output=str(tmp_path))
    written_df = spark.read.parquet(str(tmp_path / "outlier_listings"))
    expected_counts = impact.filter("outlier_count > 0").select(
        "category", "median_price", "outlier_count"
    )
    assert sorted(
        collect_tuples(written_df.groupBy("category", "median_price").count())
    ) == sorted(collect_tuples(expected_counts))
    assert written_df.count() > 20


def test_approx_quartiles_are_within_rank_error(spark, any_warehouse):
    prices_by_category = {}
    priced_listings = analyses.filter_priced_listings(
        LISTINGS.read(spark, any_warehouse)
    )
    for category, price in collect_tuples(priced_listings, "category", "retail_price"):
        prices_by_category.setdefault(category, []).append(price)
    estimates = collect_tuples(queries.approx_price_percentiles(spark, any_warehouse))
    expected_counts = {
        (category, len(prices))
        for category, prices in prices_by_category.items()
        if len(prices) >= 50
    }
    assert {row[:2] for row in estimates} == expected_counts
    for category, count, *quartiles in estimates:
        for p, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert (
                np.less(prices_by_category[category], estimate).sum()
                <= (p + 0.001) * count + 1
            )
            assert (
                np.less_equal(prices_by_category[category], estimate).sum()
                >= (p - 0.001) * count - 1
            )


def test_brand_pricing_requires_thirty_priced_listings_and_breaks_ties_by_name(spark):
    rows = [("b", 10, None), ("", 0, 1.005), (None, 5, 5)] * 30 + [("a", 1, 1)] * 29
    rows += [("a", None, 1), *[("c", 3, 2)] * 30, ("c", 34, None)]
    listings = make_table_df(
        spark, LISTINGS, make_records("brand retail_price discounted_price", *rows)
    )
    expected = [("c", 31, 4.0, 2.0), ("", 30, 0.0, 1.01), ("b", 30, 10.0, None)]
    assert collect_tuples(analyses.brand_pricing(listings)) == expected
    assert collect_tuples(analyses.brand_pricing(listings, limit=2)) == expected[:2]


def test_category_options_require_name_and_twenty_listings_regardless_of_price(spark):
    listing_counts = {"A": 20, "a": 19, "B": 21, None: 30, " ": 30}
    rows = [
        (category, None, None)
        for category, count in listing_counts.items()
        for _ in range(count)
    ]
    assert collect_tuples(
        analyses.category_options(make_listings_df(spark, *rows))
    ) == [("B", 21), ("A", 20)]
