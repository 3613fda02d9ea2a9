-- uses: file_set_baskets
WITH periods AS (
    SELECT regexp_replace(archive_name, '\.zip$', '') AS period, count(*) AS n_files
    FROM price_files WHERE archive_name IS NOT NULL GROUP BY 1
)
SELECT period, if(count(month) > 0, 'completed', 'failed') AS status, n_files, count(month) AS n_baskets,
       count(DISTINCT (merchant_id, banner_id, store_id)) FILTER (month IS NOT NULL) AS n_stores,
       coalesce(list_sort(list(DISTINCT month) FILTER (month IS NOT NULL)), []) AS months
FROM periods LEFT JOIN file_set_baskets ON kind = 'period' AND file_set = period
GROUP BY period, n_files
