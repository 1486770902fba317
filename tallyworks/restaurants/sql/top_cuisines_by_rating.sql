-- The twenty best-rated cuisines that rated restaurants list at least twenty times.
SELECT
    trim(piece, ' ' || chr(160)) AS cuisine,
    count(*) AS restaurant_count,
    round(CAST(avg(aggregate_rating) AS DECIMAL(38, 9)), 2)::DOUBLE AS avg_rating
FROM (SELECT unnest(split(cuisines, ',')) AS piece, aggregate_rating FROM restaurants)
WHERE aggregate_rating > 0
GROUP BY ALL
HAVING restaurant_count >= 20
ORDER BY avg_rating DESC, cuisine
LIMIT 20
