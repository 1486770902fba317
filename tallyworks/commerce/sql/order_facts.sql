-- Every order once, with its buyer, the totals of its payments, items and reviews, and its delivery.
WITH paid AS (
    SELECT order_id, count(*) AS payments, sum(payment_value) AS payment_total
    FROM order_payments GROUP BY order_id
),
sold AS (
    SELECT order_id, count(*) AS items, sum(price) AS item_total FROM order_items GROUP BY order_id
),
rated AS (
    SELECT order_id, count(*) AS reviews, avg(review_score) AS avg_rating
    FROM order_reviews GROUP BY order_id
)
SELECT
    order_id,
    order_status,
    customer_unique_id,
    customer_state,
    date_trunc('month', order_purchase_timestamp)::DATE AS month,
    coalesce(payments, 0) AS payment_count,
    payment_total,
    coalesce(items, 0) AS item_count,
    item_total,
    coalesce(reviews, 0) AS review_count,
    avg_rating,
    order_delivered_customer_date::DATE - order_purchase_timestamp::DATE AS delivery_days,
    CASE WHEN order_delivered_customer_date IS NOT NULL
        THEN coalesce(order_delivered_customer_date > order_estimated_delivery_date, false)
    END AS is_late
FROM shop_orders
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN paid USING (order_id)
LEFT JOIN sold USING (order_id)
LEFT JOIN rated USING (order_id)
