-- uses: enrich_daily_prices
SELECT chain, count(DISTINCT product_id) AS n_products, count(DISTINCT ean) AS n_basket_products,
       count(DISTINCT (merchant_id, banner_id, store_id)) AS n_stores, count(DISTINCT province) AS n_provinces
FROM enrich_daily_prices LEFT JOIN basket_items ON product_id = ean
WHERE product_id IS NOT NULL AND chain IS NOT NULL
GROUP BY chain
