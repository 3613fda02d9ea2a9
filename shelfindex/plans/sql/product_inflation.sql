-- uses: national_prices
WITH months AS (
    SELECT month, lag(month) OVER (ORDER BY month) AS previous FROM (SELECT DISTINCT month FROM national_prices)
)
SELECT n.product_id, n.month, n.national_price,
       (n.national_price / p.national_price - 1) * 100 AS change_pct,
       100 * (n.subtotal - p.subtotal) / p.month_total AS contribution_pp
FROM national_prices n
JOIN months m ON m.month = n.month
LEFT JOIN national_prices p ON p.product_id = n.product_id AND p.month = m.previous
