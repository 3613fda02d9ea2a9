-- uses: located_baskets, population_weights
SELECT province, month, region, count(*) AS n_stores, avg(basket_total) AS province_value, weight
FROM located_baskets JOIN population_weights USING (province)
GROUP BY ALL
