-- Every city, null included.
SELECT city FROM restaurants GROUP BY city
ORDER BY city NULLS LAST
