-- uses: typed_price_lines, unpivot_prices, detect_scale, clean_prices, excluded_merchants
WITH lines AS (
    SELECT file_id, count(*) AS n_lines, count(*) FILTER (is_trailer) AS n_trailers,
           count(*) FILTER (is_overlong AND NOT is_trailer) AS n_overlong
    FROM typed_price_lines GROUP BY file_id
), fates AS (
    SELECT u.file_id,
           CASE WHEN u.merchant_id IN (FROM excluded_merchants) THEN 'excluded'
                WHEN u.merchant_id + u.banner_id + u.store_id IS NULL OR u.product_id IS NULL THEN 'bad_key'
                WHEN raw_price / factor < 5 THEN 'below_floor'
                ELSE 'candidate' END AS fate
    FROM unpivot_prices u JOIN detect_scale USING (file_id)
), kept AS (
    SELECT file_id, count(*) AS n FROM clean_prices GROUP BY file_id
)
SELECT file_id,
       coalesce(max(n_lines), 0) AS n_lines,
       coalesce(max(n_trailers), 0) AS n_trailers,
       coalesce(max(n_overlong), 0) AS n_overlong,
       count(fate) AS n_prices,
       count(*) FILTER (fate = 'excluded') AS n_excluded,
       count(*) FILTER (fate = 'bad_key') AS n_bad_key,
       count(*) FILTER (fate = 'below_floor') AS n_below_floor,
       count(*) FILTER (fate = 'candidate') - coalesce(max(kept.n), 0) AS n_duplicates,
       coalesce(max(kept.n), 0) AS n_kept
FROM price_files LEFT JOIN lines USING (file_id) LEFT JOIN kept USING (file_id) LEFT JOIN fates USING (file_id)
GROUP BY file_id
