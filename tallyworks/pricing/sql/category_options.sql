-- The named categories with at least twenty listings.
WITH catalogue AS (
    SELECT
        *,
        trim(
            regexp_replace(trim(product_category_tree, '["]'), '(?s)>>.*', ''), ' ' || chr(160)
        ) AS category
    FROM listings
)
SELECT category, count(*) AS product_count
FROM catalogue
GROUP BY category
HAVING length(category) > 0 AND product_count >= 20
ORDER BY product_count DESC, category
