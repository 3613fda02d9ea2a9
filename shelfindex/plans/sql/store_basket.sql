-- uses: basket_line_items
SELECT merchant_id, banner_id, store_id, month, sum(subtotal) AS basket_total,
       count(*) FILTER (NOT is_imputed) AS n_own, count(*) FILTER (is_imputed) AS n_imputed
FROM basket_line_items
GROUP BY ALL
