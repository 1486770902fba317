-- How the rating goes with cost and price tier, in each currency with twenty rated restaurants.
SELECT
    currency,
    count(*) AS restaurant_count,
    round(CAST(avg(aggregate_rating) AS DECIMAL(38, 9)), 2)::DOUBLE AS avg_rating,
    round(CAST(avg(average_cost_for_two) AS DECIMAL(38, 9)), 2)::DOUBLE AS avg_cost_for_two,
    round(TRY_CAST(corr(aggregate_rating, average_cost_for_two) AS DECIMAL(38, 9)), 3)::DOUBLE
        AS cost_vs_rating,
    round(TRY_CAST(corr(aggregate_rating, price_range) AS DECIMAL(38, 9)), 3)::DOUBLE
        AS price_range_vs_rating
FROM restaurants
WHERE aggregate_rating > 0
GROUP BY currency
HAVING count(currency) >= 20
ORDER BY restaurant_count DESC, currency
