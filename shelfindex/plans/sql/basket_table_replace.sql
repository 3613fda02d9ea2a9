-- uses: store_basket, file_set_baskets
WITH loads AS (
    SELECT * EXCLUDE (kind, file_set), 1 AS load_no FROM file_set_baskets WHERE kind = 'early'
    UNION ALL
    SELECT *, 2 FROM store_basket
)
SELECT * EXCLUDE (load_no), month[1:4] || if(month[6:7] <= '06', 'A', 'B') AS semester, load_no::BIGINT AS load_no
FROM loads
WHERE (semester = '2023B') = (load_no = 2)
