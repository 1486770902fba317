-- The fifteen largest categories' price quartiles, one row each.
WITH catalogue AS (
    SELECT
        *,
        trim(
            regexp_replace(trim(product_category_tree, '["]'), '(?s)>>.*', ''), ' ' || chr(160)
        ) AS category
    FROM listings
    WHERE retail_price > 0
),
largest AS (
    SELECT category, quantile_cont(retail_price, [0.25, 0.5, 0.75]) AS quartiles
    FROM catalogue
    GROUP BY category
    HAVING count(*) >= 50
    ORDER BY count(*) DESC, category
    LIMIT 15
)
SELECT
    category,
    unnest(['q1', 'median_price', 'q3']) AS stat,
    round(CAST(unnest(quartiles) AS DECIMAL(38, 9)), 2)::DOUBLE AS price
FROM largest
