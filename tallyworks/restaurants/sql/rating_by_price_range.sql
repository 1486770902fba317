-- Count, mean rating and mean cost of each price tier.
WITH guide AS (
    SELECT *, if(aggregate_rating > 0, aggregate_rating, NULL) AS rating
    FROM restaurants
)
SELECT
    price_range,
    count(*) AS restaurant_count,
    round(CAST(avg(rating) AS DECIMAL(38, 9)), 2)::DOUBLE AS avg_rating,
    round(CAST(avg(average_cost_for_two) AS DECIMAL(38, 9)), 2)::DOUBLE AS avg_cost_for_two
FROM guide
GROUP BY price_range
ORDER BY price_range
