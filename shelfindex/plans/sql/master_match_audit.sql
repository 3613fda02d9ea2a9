-- uses: enrich_daily_prices, product_dimension, store_dimension
SELECT price_date, coalesce(merchant_id, -1) AS merchant_id, count(*) AS n_rows,
       100 * count(e.brand) / count(*) AS brand_match_pct,
       count(*) - count(e.province) AS n_no_province,
       count(DISTINCT product_id) FILTER (p.row_id IS NULL) AS n_unknown_products,
       count(DISTINCT (banner_id, store_id))
           FILTER (s.row_id IS NULL AND e.merchant_id + banner_id + store_id IS NOT NULL) AS n_unknown_stores
FROM enrich_daily_prices e
LEFT JOIN product_dimension p USING (product_id)
LEFT JOIN store_dimension s USING (merchant_id, banner_id, store_id)
GROUP BY 1, 2
