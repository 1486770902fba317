-- The three deepest discounts in every category, with ties.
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
    WHERE discount_pct IS NOT NULL
)
SELECT category, product_name, brand, retail_price, discounted_price, discount_pct
FROM catalogue
QUALIFY rank() OVER (PARTITION BY category ORDER BY discount_pct DESC) <= 3
ORDER BY category, discount_pct DESC, product_name, brand, retail_price, discounted_price
