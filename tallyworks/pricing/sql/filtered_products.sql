-- The 200 deepest discounts in Apparel with a list price of at most 1000.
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
    WHERE retail_price <= 1000
)
SELECT product_name, brand, category, retail_price, discounted_price, discount_pct
FROM catalogue
WHERE category = 'Apparel'
ORDER BY discount_pct DESC, product_name, brand, retail_price, discounted_price
LIMIT 200
