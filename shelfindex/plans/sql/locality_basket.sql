-- uses: located_baskets
WITH towns AS (
    SELECT month, province, trim(locality, E' \t\r\n') AS locality, basket_total,
           avg(basket_total) OVER (PARTITION BY month) AS country_mean
    FROM located_baskets
)
SELECT month, province, locality, count(*) AS n_stores, avg(basket_total) AS mean_basket,
       (avg(basket_total) / max(country_mean) - 1) * 100 AS vs_country_pct
FROM towns
WHERE province IS NOT NULL AND locality <> ''
GROUP BY ALL
