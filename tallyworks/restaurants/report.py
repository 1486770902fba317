"""End-to-end restaurant report, from CSV and workbook ingestion to written results."""

from tallyworks.plans.report import HEADLINE, Report, Step
from tallyworks.profiling.analyses import column_profile
from tallyworks.restaurants import analyses
from tallyworks.restaurants.ingest import COUNTRY_CODES_EXPORT, RESTAURANTS_EXPORT

RESTAURANTS_REPORT = Report(
    exports=[RESTAURANTS_EXPORT, COUNTRY_CODES_EXPORT],
    analyses={
        HEADLINE: Step(analyses.headline, "restaurants", "per_country"),
        "profile": Step(column_profile, "restaurants"),
        "per_country": Step(analyses.per_country, "restaurants", "country_codes"),
        "top_cities_by_count": Step(analyses.top_cities_by_count, "restaurants"),
        "top_cuisines_by_count": Step(analyses.top_cuisines_by_count, "restaurants"),
        "top_cuisines_by_rating": Step(analyses.top_cuisines_by_rating, "restaurants"),
        "cost_rating_correlation": Step(
            analyses.cost_rating_correlation, "restaurants"
        ),
        "cost_rating_by_currency": Step(
            analyses.cost_rating_by_currency, "restaurants"
        ),
        "rating_by_price_range": Step(analyses.rating_by_price_range, "restaurants"),
        "rating_distribution": Step(analyses.rating_distribution, "restaurants"),
        "best_value": Step(analyses.best_value, "restaurants"),
        "online_delivery_impact": Step(analyses.online_delivery_impact, "restaurants"),
        "table_booking_impact": Step(analyses.table_booking_impact, "restaurants"),
        "city_options": Step(analyses.city_options, "restaurants"),
        "filtered": Step(analyses.filtered, "restaurants"),
    },
)
