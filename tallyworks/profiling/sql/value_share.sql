-- The unrated share of all restaurants, and the late share of order lines that have a flag.
WITH counts(measure, match_count, row_count) AS (
    SELECT 'unrated', count(*) FILTER (aggregate_rating = 0), count(*)
    FROM restaurants
    UNION ALL
    SELECT 'late', count(*) FILTER (late_delivery_risk = 1), count(late_delivery_risk)
    FROM supply_orders
)
SELECT *, match_count / nullif(row_count, 0) AS share FROM counts
