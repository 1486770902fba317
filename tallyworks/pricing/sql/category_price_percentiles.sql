-- Exact price quartiles and range of the fifteen largest categories.
WITH catalogue AS (
    SELECT
        *,
        trim(
            regexp_replace(trim(product_category_tree, '["]'), '(?s)>>.*', ''), ' ' || chr(160)
        ) AS category
    FROM listings
    WHERE retail_price > 0
)
SELECT
    category,
    count(*) AS product_count,
    round(CAST(avg(retail_price) AS DECIMAL(38, 9)), 2)::DOUBLE AS avg_price,
    round(CAST(quantile_cont(retail_price, 0.5) AS DECIMAL(38, 9)), 2)::DOUBLE AS median_price,
    round(CAST(quantile_cont(retail_price, 0.25) AS DECIMAL(38, 9)), 2)::DOUBLE AS q1,
    round(CAST(quantile_cont(retail_price, 0.75) AS DECIMAL(38, 9)), 2)::DOUBLE AS q3,
    round(CAST(max(retail_price) - min(retail_price) AS DECIMAL(38, 9)), 2)::DOUBLE AS price_range
FROM catalogue
GROUP BY category
HAVING product_count >= 50
ORDER BY product_count DESC, category
LIMIT 15
