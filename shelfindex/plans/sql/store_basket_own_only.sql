-- uses: basket_line_items
SELECT merchant_id, banner_id, store_id, month, sum(subtotal) FILTER (NOT is_imputed) AS own_total,
       count(*) FILTER (NOT is_imputed) AS n_own, count(*) FILTER (is_imputed) AS n_missing,
       sum(subtotal) FILTER (NOT is_imputed) / nullif(sum(subtotal), 0) AS own_share
FROM basket_line_items
GROUP BY ALL
