-- uses: store_basket
SELECT month, count(*) AS n_stores,
       round_even(avg(basket_total), 0) AS mean_basket,
       round_even(min(basket_total), 0) AS min_basket,
       round_even(max(basket_total), 0) AS max_basket,
       round_even(median(basket_total), 0) AS median_basket,
       round_even(100 * stddev_samp(basket_total) / avg(basket_total), 2) AS cv_pct
FROM store_basket
WHERE month = (SELECT max(month) FROM store_basket)
GROUP BY month
