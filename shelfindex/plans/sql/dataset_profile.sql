-- uses: clean_prices, store_dimension
SELECT count(*) AS n_rows, count(DISTINCT product_id) AS n_products,
       count(DISTINCT (merchant_id, banner_id, store_id)) AS n_stores,
       count(DISTINCT province) AS n_provinces, count(DISTINCT chain) AS n_chains,
       min(price_date) AS first_date, max(price_date) AS last_date,
       coalesce(list_sort(list(DISTINCT strftime(price_date, '%Y-%m'))), []) AS months
FROM clean_prices LEFT JOIN store_dimension USING (merchant_id, banner_id, store_id)
