-- uses: label_stores, store_dimension
WITH fates AS (
    SELECT *, CASE WHEN merchant_id + banner_id + store_id IS NULL THEN 'bad_key'
                   WHEN is_web THEN 'web'
                   WHEN is_mislocated THEN 'mislocated'
                   WHEN row_id IN (SELECT row_id FROM store_dimension) THEN 'kept'
                   ELSE 'duplicate' END AS fate
    FROM label_stores
)
SELECT coalesce(merchant_id, -1) AS merchant_id, count(*) AS n_rows,
       count(*) FILTER (fate = 'bad_key') AS n_bad_key,
       count(*) FILTER (fate = 'web') AS n_web,
       count(*) FILTER (fate = 'mislocated') AS n_mislocated,
       count(*) FILTER (fate = 'duplicate') AS n_duplicates,
       count(*) FILTER (fate = 'kept') AS n_kept,
       count(*) FILTER (fate = 'kept' AND province IS NULL) AS n_no_province,
       count(*) FILTER (fate = 'kept' AND province IS NOT NULL AND region IS NULL) AS n_unlisted_province,
       count(*) FILTER (fate = 'kept' AND chain IS NULL) AS n_no_chain,
       count(*) FILTER (fate = 'kept' AND NOT in_country) AS n_bad_coordinates
FROM fates
GROUP BY 1
