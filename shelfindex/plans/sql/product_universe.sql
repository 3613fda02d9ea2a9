-- uses: enrich_daily_prices
WITH wordings AS (
    SELECT product_id, productos_descripcion AS usual_description
    FROM enrich_daily_prices JOIN daily_prices USING (row_id)
    WHERE productos_descripcion IS NOT NULL
    GROUP BY product_id, productos_descripcion
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, productos_descripcion) = 1
)
SELECT product_id, count(*) AS n_rows, usual_description, description, brand, department, category,
       count(DISTINCT province) AS n_provinces, count(DISTINCT chain) AS n_chains,
       count(DISTINCT (merchant_id, banner_id, store_id)) FILTER (merchant_id + banner_id + store_id IS NOT NULL)
           AS n_stores
FROM enrich_daily_prices LEFT JOIN wordings USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY ALL
