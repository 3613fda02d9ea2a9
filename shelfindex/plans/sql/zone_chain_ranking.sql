-- uses: located_baskets
WITH members AS (
    SELECT *, 'region' AS zone_level, region AS zone FROM located_baskets
    UNION ALL SELECT *, 'province', province FROM located_baskets
), means AS (
    SELECT month, zone_level, zone, chain, count(*) AS n_stores, avg(basket_total) AS mean_basket
    FROM members WHERE region IS NOT NULL AND chain IS NOT NULL GROUP BY ALL
)
SELECT *, (mean_basket / avg(mean_basket) OVER peers - 1) * 100 AS vs_mean_pct,
       row_number() OVER (peers ORDER BY round(mean_basket, 4), chain) AS ranking
FROM means
WINDOW peers AS (PARTITION BY month, zone_level, zone)
