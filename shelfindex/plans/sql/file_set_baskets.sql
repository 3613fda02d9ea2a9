-- uses: clean_prices, named_months, select_month_source
-- Store baskets of sets of files that are valued on their own: each archive, each ready month, and an early load.
WITH file_sets AS (
    SELECT 'period' AS kind, regexp_replace(archive_name, '\.zip$', '') AS file_set, file_id
    FROM price_files WHERE archive_name IS NOT NULL
    UNION ALL
    SELECT 'month', month, file_id
    FROM named_months JOIN select_month_source USING (month, archive_name) WHERE status = 'ready'
    UNION ALL
    SELECT 'early', '', file_id FROM price_files WHERE arrived_at < TIMESTAMPTZ '2024-02-15 00:00:00+00'
), own AS (
    SELECT kind, file_set, merchant_id, banner_id, store_id, product_id, cantidad,
           strftime(price_date, '%Y-%m') AS month, avg(price) AS own_price
    FROM clean_prices JOIN file_sets USING (file_id) JOIN basket_items ON product_id = ean
    GROUP BY ALL
), national_means AS (
    SELECT kind, file_set, month, product_id, cantidad, avg(own_price) AS national_price FROM own GROUP BY ALL
), qualifying AS (
    SELECT kind, file_set, month, merchant_id, banner_id, store_id, count(*) AS n_own
    FROM own GROUP BY ALL HAVING count(*) >= 20
)
SELECT kind, file_set, merchant_id, banner_id, store_id, month,
       sum(cantidad * coalesce(own_price, national_price)) AS basket_total,
       n_own, (SELECT count(*) FROM basket_items) - n_own AS n_imputed
FROM qualifying
JOIN national_means USING (kind, file_set, month)
LEFT JOIN own USING (kind, file_set, month, merchant_id, banner_id, store_id, product_id, cantidad)
GROUP BY kind, file_set, merchant_id, banner_id, store_id, month, n_own
