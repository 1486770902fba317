-- Every product category, null included.
SELECT category_name AS category FROM supply_orders GROUP BY category_name
ORDER BY category NULLS LAST
