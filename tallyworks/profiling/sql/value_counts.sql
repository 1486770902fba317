-- Order lines per shipping mode.
SELECT shipping_mode AS value, count(*) AS row_count
FROM supply_orders
WHERE shipping_mode IS NOT NULL
GROUP BY ALL
ORDER BY row_count DESC, value
