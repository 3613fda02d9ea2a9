-- uses: province_basket
SELECT region, month, avg(province_value) AS region_value, count(*) AS n_provinces, sum(n_stores)::BIGINT AS n_stores
FROM province_basket
GROUP BY ALL
