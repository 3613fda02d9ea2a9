-- uses: located_baskets
-- The four monthly league tables.
WITH members AS (
    SELECT month, 'chain' AS report, chain AS name, basket_total FROM located_baskets
    UNION ALL SELECT month, 'metro_chain', chain, basket_total FROM located_baskets WHERE is_metro
    UNION ALL SELECT month, 'province', province, basket_total FROM located_baskets WHERE region IS NOT NULL
    UNION ALL SELECT month, 'neighbourhood', neighbourhood, basket_total FROM located_baskets
), means AS (
    SELECT month, report, name, count(*) AS n_stores, avg(basket_total) AS mean_basket
    FROM members WHERE name IS NOT NULL GROUP BY ALL
)
SELECT *, (mean_basket / avg(mean_basket) OVER (PARTITION BY month, report) - 1) * 100 AS vs_mean_pct,
       row_number() OVER (
           PARTITION BY month, report ORDER BY round(mean_basket, 4) * if(report = 'neighbourhood', -1, 1), name
       ) AS ranking
FROM means
WHERE report <> 'neighbourhood' OR n_stores >= 2
