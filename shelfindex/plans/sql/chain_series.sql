-- uses: located_baskets
SELECT chain, month, avg(basket_total) AS mean_basket, count(*) AS n_stores
FROM located_baskets
WHERE chain IS NOT NULL
GROUP BY ALL
