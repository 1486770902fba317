-- The twenty categories with the most item revenue. An item counts once per review of its order.
SELECT
    coalesce(product_category_name_english, product_category_name, 'unknown') AS category,
    count(DISTINCT order_id) AS orders,
    count(*) AS items_sold,
    round(sum(price::DECIMAL(38, 9)), 2)::DOUBLE AS revenue,
    round(CAST(avg(price) AS DECIMAL(38, 9)), 2)::DOUBLE AS avg_item_price,
    round(CAST(avg(review_score) AS DECIMAL(38, 9)), 2)::DOUBLE AS avg_rating
FROM order_items
JOIN shop_products USING (product_id)
LEFT JOIN category_translation USING (product_category_name)
LEFT JOIN order_reviews USING (order_id)
GROUP BY ALL
ORDER BY revenue DESC, category
LIMIT 20
