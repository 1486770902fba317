-- The twenty most listed cuisines.
SELECT trim(piece, ' ' || chr(160)) AS cuisine, count(*) AS restaurant_count
FROM (SELECT unnest(split(cuisines, ',')) AS piece FROM restaurants)
GROUP BY ALL
ORDER BY restaurant_count DESC, cuisine
LIMIT 20
