-- uses: store_basket
SELECT month, count(*) AS n_stores, avg(basket_total) AS mean_basket, stddev_samp(basket_total) AS std_basket,
       quantile_cont(basket_total, 0.05) AS p5, quantile_cont(basket_total, 0.25) AS p25,
       quantile_cont(basket_total, 0.5) AS p50, quantile_cont(basket_total, 0.75) AS p75,
       quantile_cont(basket_total, 0.95) AS p95,
       stddev_samp(basket_total) / avg(basket_total) AS cv,
       quantile_cont(basket_total, 0.9) / quantile_cont(basket_total, 0.1) - 1 AS p90_p10_gap
FROM store_basket
GROUP BY month
