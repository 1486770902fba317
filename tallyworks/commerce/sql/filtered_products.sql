-- The 200 linens with the most revenue. An item counts once per review of its order.
SELECT
    product_id,
    coalesce(product_category_name_english, product_category_name) AS category,
    count(*) AS items_sold,
    round(sum(price::DECIMAL(38, 9)), 2)::DOUBLE AS revenue,
    round(CAST(avg(review_score) AS DECIMAL(38, 9)), 2)::DOUBLE AS avg_rating
FROM order_items
JOIN shop_products USING (product_id)
LEFT JOIN category_translation USING (product_category_name)
LEFT JOIN order_reviews USING (order_id)
WHERE category = 'linens'
GROUP BY ALL
ORDER BY revenue DESC, product_id
LIMIT 200
