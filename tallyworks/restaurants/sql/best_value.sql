-- The twenty restaurants rated 4 or better with the most rating per thousand of cost.
SELECT
    restaurant_name,
    city,
    cuisines,
    average_cost_for_two AS cost_for_two,
    aggregate_rating AS rating,
    round(CAST(1000 * rating / cost_for_two AS DECIMAL(38, 9)), 3)::DOUBLE AS value_score
FROM restaurants
WHERE rating >= 4 AND cost_for_two > 0
ORDER BY value_score DESC, restaurant_name, city, cuisines, cost_for_two, rating
LIMIT 20
