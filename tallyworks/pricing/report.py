"""End-to-end pricing report, from CSV ingestion to written results."""

from tallyworks.plans.report import HEADLINE, Report, Step
from tallyworks.pricing import analyses, spread
from tallyworks.pricing.ingest import LISTINGS_EXPORT
from tallyworks.profiling.analyses import column_profile

PRICING_REPORT = Report(
    exports=[LISTINGS_EXPORT],
    shared={"prices": Step(spread.price_distribution, "listings")},
    analyses={
        HEADLINE: Step(analyses.headline, "listings"),
        "profile": Step(column_profile, "listings"),
        "category_overview": Step(analyses.category_overview, "listings"),
        "category_price_percentiles": Step(spread.category_price_percentiles, "prices"),
        "price_quartiles_long": Step(
            spread.price_quartiles_long, "category_price_percentiles"
        ),
        "price_tier_binning": Step(analyses.price_tier_binning, "listings"),
        "top_discounted_products": Step(analyses.top_discounted_products, "listings"),
        "brand_pricing": Step(analyses.brand_pricing, "listings"),
        "discount_vs_rating_correlation": Step(
            analyses.discount_vs_rating_correlation, "listings"
        ),
        "category_medians": Step(spread.category_medians, "prices"),
        "outlier_listings": Step(
            spread.outlier_listings, "listings", "category_medians"
        ),
        "price_outliers": Step(spread.price_outliers, "outlier_listings"),
        "outlier_impact": Step(spread.outlier_impact, "prices", "category_medians"),
        "category_options": Step(analyses.category_options, "listings"),
        "filtered_products": Step(analyses.filtered_products, "listings"),
    },
)
