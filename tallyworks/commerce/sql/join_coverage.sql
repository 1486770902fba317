-- For each join of the analyses, the left rows by their number of partners.
WITH links(link) AS (
    VALUES
        ('orders_customers'),
        ('orders_payments'),
        ('items_products'),
        ('items_reviews'),
        ('products_translation')
),
left_rows(link, has_key, partners) AS (
    SELECT
        'orders_customers',
        customer_id IS NOT NULL,
        (
            SELECT count(*) FROM shop_customers
            WHERE customer_id = l.customer_id
        )
    FROM shop_orders AS l
    UNION ALL
    SELECT
        'orders_payments',
        order_id IS NOT NULL,
        (
            SELECT count(*) FROM order_payments
            WHERE order_id = l.order_id
        )
    FROM shop_orders AS l
    UNION ALL
    SELECT
        'items_products',
        product_id IS NOT NULL,
        (
            SELECT count(*) FROM shop_products
            WHERE product_id = l.product_id
        )
    FROM order_items AS l
    UNION ALL
    SELECT
        'items_reviews',
        order_id IS NOT NULL,
        (
            SELECT count(*) FROM order_reviews
            WHERE order_id = l.order_id
        )
    FROM order_items AS l
    UNION ALL
    SELECT
        'products_translation',
        product_category_name IS NOT NULL,
        (
            SELECT count(*) FROM category_translation
            WHERE product_category_name = l.product_category_name
        )
    FROM shop_products AS l
)
SELECT
    link,
    count(has_key) AS row_count,
    count(*) FILTER (NOT has_key) AS null_key,
    count(*) FILTER (has_key AND partners = 0) AS unmatched,
    count(*) FILTER (partners = 1) AS matched_once,
    count(*) FILTER (partners > 1) AS matched_many
FROM links LEFT JOIN left_rows USING (link)
GROUP BY link
