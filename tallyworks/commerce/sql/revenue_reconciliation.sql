-- Payments, item prices and review-weighted item prices per order status.
WITH ids AS (
    SELECT order_id FROM shop_orders
    UNION SELECT order_id FROM order_items
    UNION SELECT order_id FROM order_payments
),
paid AS (
    SELECT order_id, sum(payment_value::DECIMAL(30, 9)) AS amount FROM order_payments GROUP BY ALL
),
priced AS (SELECT order_id, sum(price::DECIMAL(30, 9)) AS amount FROM order_items GROUP BY ALL),
reviewed AS (SELECT order_id, count(*) AS times FROM order_reviews GROUP BY ALL)
SELECT
    shop_orders.order_id IS NOT NULL AS order_known,
    order_status,
    count(*) AS order_count,
    round(coalesce(sum(paid.amount), 0), 2)::DOUBLE AS payment_total,
    round(coalesce(sum(priced.amount), 0), 2)::DOUBLE AS item_total,
    round(coalesce(sum(priced.amount * coalesce(times, 1)), 0), 2)::DOUBLE
        AS review_weighted_item_total
FROM ids
LEFT JOIN shop_orders USING (order_id)
LEFT JOIN paid USING (order_id)
LEFT JOIN priced USING (order_id)
LEFT JOIN reviewed USING (order_id)
GROUP BY ALL
