-- The share of listings whose rating is a finite decimal number.
WITH ratings AS (
    SELECT
        CASE WHEN regexp_full_match(product_rating, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(TRY_CAST(product_rating AS DOUBLE))
            THEN TRY_CAST(product_rating AS DOUBLE)
        END AS rating
    FROM listings
)
SELECT
    count(rating) AS numeric_count,
    count(*) AS row_count,
    numeric_count / nullif(row_count, 0) AS share
FROM ratings
