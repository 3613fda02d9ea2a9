-- uses: enrich_daily_prices
SELECT province, count(DISTINCT product_id) AS n_products, count(DISTINCT chain) AS n_chains, count(*) AS n_rows,
       row_number() OVER (ORDER BY count(DISTINCT product_id) DESC, province) AS ranking
FROM enrich_daily_prices
WHERE product_id IS NOT NULL AND province IS NOT NULL
GROUP BY province
