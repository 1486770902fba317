-- Rated restaurants per rating label.
SELECT
    rating_text,
    count(*) AS restaurant_count,
    round(CAST(avg(aggregate_rating) AS DECIMAL(38, 9)), 2)::DOUBLE AS avg_rating
FROM restaurants
WHERE aggregate_rating > 0
GROUP BY rating_text
ORDER BY avg_rating DESC, rating_text
