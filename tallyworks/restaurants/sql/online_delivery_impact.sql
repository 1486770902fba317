-- Rating and votes with and without online delivery.
WITH guide AS (
    SELECT *, if(aggregate_rating > 0, aggregate_rating, NULL) AS rating
    FROM restaurants
)
SELECT
    has_online_delivery,
    count(*) AS restaurant_count,
    round(CAST(avg(rating) AS DECIMAL(38, 9)), 2)::DOUBLE AS avg_rating,
    round(CAST(avg(votes) AS DECIMAL(38, 9)), 1)::DOUBLE AS avg_votes
FROM guide
GROUP BY has_online_delivery
