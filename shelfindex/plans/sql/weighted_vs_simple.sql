-- uses: store_basket, national_basket
WITH plain AS (
    SELECT month, count(*) AS n_stores, avg(basket_total) AS simple_value FROM store_basket GROUP BY month
)
SELECT month, n_stores, simple_value, national_value AS weighted_value, weight_covered,
       (national_value / simple_value - 1) * 100 AS gap_pct, gap_pct IS NULL OR abs(gap_pct) > 2 AS is_flagged
FROM plain LEFT JOIN national_basket USING (month)
