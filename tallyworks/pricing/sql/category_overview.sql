-- Prices and discounts of the twenty largest categories.
WITH catalogue AS (
    SELECT
        *,
        CASE WHEN retail_price > 0 THEN
            round(CAST(100 - 100 * discounted_price / retail_price AS DECIMAL(38, 9)), 1)::DOUBLE
        END AS discount_pct,
        trim(
            regexp_replace(trim(product_category_tree, '["]'), '(?s)>>.*', ''), ' ' || chr(160)
        ) AS category
    FROM listings
    WHERE retail_price + discounted_price IS NOT NULL
)
SELECT
    category,
    count(*) AS product_count,
    round(CAST(avg(retail_price) AS DECIMAL(38, 9)), 2)::DOUBLE AS avg_retail_price,
    round(CAST(avg(discounted_price) AS DECIMAL(38, 9)), 2)::DOUBLE AS avg_discounted_price,
    round(CAST(avg(discount_pct) AS DECIMAL(38, 9)), 2)::DOUBLE AS avg_discount_pct
FROM catalogue
GROUP BY category
ORDER BY product_count DESC, category
LIMIT 20
