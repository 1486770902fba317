-- How the rating goes with cost and price tier. An undefined correlation is null.
SELECT
    round(TRY_CAST(by_cost AS DECIMAL(38, 9)), 3)::DOUBLE AS cost_vs_rating,
    round(TRY_CAST(by_tier AS DECIMAL(38, 9)), 3)::DOUBLE AS price_range_vs_rating
FROM (
    SELECT
        corr(aggregate_rating, average_cost_for_two) AS by_cost,
        corr(aggregate_rating, price_range) AS by_tier
    FROM restaurants
    WHERE aggregate_rating > 0
)
