-- Each sizeable category's outliers, and its mean price with and without them.
WITH catalogue AS (
    SELECT
        *,
        trim(
            regexp_replace(trim(product_category_tree, '["]'), '(?s)>>.*', ''), ' ' || chr(160)
        ) AS category
    FROM listings
    WHERE retail_price > 0
),
judged AS (
    SELECT
        *,
        median(retail_price) OVER peers AS median_price,
        retail_price::DECIMAL(30, 9) > 10 * median_price::DECIMAL(30, 9) AS is_outlier
    FROM catalogue
    WINDOW peers AS (PARTITION BY category)
    QUALIFY count(category) OVER peers >= 20
)
SELECT
    category,
    count(*) AS product_count,
    median_price,
    count(*) FILTER (is_outlier) AS outlier_count,
    round(CAST(avg(retail_price) AS DECIMAL(38, 9)), 2)::DOUBLE AS avg_price,
    round(CAST(avg(retail_price) FILTER (NOT is_outlier) AS DECIMAL(38, 9)), 2)::DOUBLE
        AS avg_price_without_outliers
FROM judged
GROUP BY category, median_price
