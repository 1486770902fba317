-- The 200 best-rated restaurants of Quelmora that are rated 3.5 or better.
SELECT
    restaurant_name,
    city,
    cuisines,
    average_cost_for_two AS cost_for_two,
    price_range,
    aggregate_rating AS rating,
    votes
FROM restaurants
WHERE city = 'Quelmora' AND rating >= 3.5
ORDER BY rating DESC, votes DESC, restaurant_name, cuisines, cost_for_two, price_range
LIMIT 200
