-- uses: basket_line_items
WITH costs AS (
    SELECT month, category, sum(subtotal) / count(DISTINCT (merchant_id, banner_id, store_id)) AS mean_cost,
           100 * avg(is_imputed::INT) AS imputed_pct
    FROM basket_line_items
    GROUP BY ALL
)
SELECT month, category, mean_cost, 100 * mean_cost / nullif(sum(mean_cost) OVER (PARTITION BY month), 0) AS share_pct,
       imputed_pct,
       (mean_cost / nullif(lag(mean_cost) OVER (PARTITION BY category ORDER BY month), 0) - 1) * 100 AS change_pct
FROM costs
