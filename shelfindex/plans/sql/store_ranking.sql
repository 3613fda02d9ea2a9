-- uses: located_baskets
SELECT merchant_id, banner_id, store_id, month, province, basket_total,
       row_number() OVER (PARTITION BY month ORDER BY round(basket_total, 4), merchant_id, banner_id, store_id)
           AS national_ranking,
       CASE WHEN province IS NOT NULL
            THEN row_number() OVER (peers ORDER BY round(basket_total, 4), merchant_id, banner_id, store_id)
       END AS province_ranking,
       CASE WHEN province IS NOT NULL
            THEN (basket_total / avg(basket_total) OVER peers - 1) * 100 END AS vs_province_pct
FROM located_baskets
WINDOW peers AS (PARTITION BY month, province)
