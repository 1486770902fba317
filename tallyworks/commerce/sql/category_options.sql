-- The categories that products have, in English where there is a translation.
SELECT coalesce(product_category_name_english, product_category_name) AS category
FROM shop_products LEFT JOIN category_translation USING (product_category_name)
WHERE category IS NOT NULL
GROUP BY ALL
ORDER BY category
