-- The headline of the restaurant report.
SELECT
    count(*) AS restaurant_count,
    count(*) FILTER (aggregate_rating = 0) AS unrated_count,
    count(*) FILTER (country_code IN (SELECT country_code FROM country_codes)) AS matched_count,
    round(TRY_CAST(corr(rating, average_cost_for_two) AS DECIMAL(38, 9)), 3)::DOUBLE
        AS cost_vs_rating,
    round(TRY_CAST(corr(rating, price_range) AS DECIMAL(38, 9)), 3)::DOUBLE AS price_range_vs_rating
FROM (SELECT *, if(aggregate_rating > 0, aggregate_rating, NULL) AS rating FROM restaurants)
