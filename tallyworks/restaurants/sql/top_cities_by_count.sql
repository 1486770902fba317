-- The twenty cities with the most restaurants.
WITH guide AS (
    SELECT *, if(aggregate_rating > 0, aggregate_rating, NULL) AS rating
    FROM restaurants
)
SELECT
    city,
    count(*) AS restaurant_count,
    round(CAST(avg(rating) AS DECIMAL(38, 9)), 2)::DOUBLE AS avg_rating,
    round(CAST(avg(average_cost_for_two) AS DECIMAL(38, 9)), 2)::DOUBLE AS avg_cost_for_two
FROM guide
GROUP BY city
ORDER BY restaurant_count DESC, city
LIMIT 20
