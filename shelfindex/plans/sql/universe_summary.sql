-- uses: product_universe
SELECT count(*) AS n_products, count(ean) AS n_in_basket, count(*) FILTER (n_provinces >= 20) AS n_widespread,
       avg(n_chains) AS mean_chains
FROM product_universe LEFT JOIN basket_items ON product_id = ean
