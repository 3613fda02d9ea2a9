-- uses: file_set_baskets, basket_table_replace
SELECT merchant_id, banner_id, store_id, month, before.basket_total AS previous_total, after.basket_total,
       CASE WHEN previous_total IS NULL THEN 'added'
            WHEN after.basket_total IS NULL THEN 'removed'
            WHEN abs(after.basket_total - previous_total) >= 0.005 THEN 'revised'
            ELSE 'unchanged' END AS revision
FROM (SELECT * FROM file_set_baskets WHERE kind = 'early') AS before
FULL JOIN basket_table_replace AS after USING (merchant_id, banner_id, store_id, month)
