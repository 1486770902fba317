-- Count, mean rating and mean cost by country name.
WITH guide AS (
    SELECT *, if(aggregate_rating > 0, aggregate_rating, NULL) AS rating
    FROM restaurants JOIN country_codes USING (country_code)
)
SELECT
    country,
    count(*) AS restaurant_count,
    round(CAST(avg(rating) AS DECIMAL(38, 9)), 2)::DOUBLE AS avg_rating,
    round(CAST(avg(average_cost_for_two) AS DECIMAL(38, 9)), 2)::DOUBLE AS avg_cost_for_two
FROM guide
GROUP BY country
ORDER BY restaurant_count DESC, country
