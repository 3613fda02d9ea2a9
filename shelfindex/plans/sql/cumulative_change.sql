-- uses: national_basket, cpi_series
WITH levels AS (
    SELECT 'basket' AS series, month, national_value AS amount FROM national_basket
    UNION ALL SELECT 'cpi', month, cpi_level FROM cpi_series
    UNION ALL SELECT 'food', month, food_level FROM cpi_series
), spans AS (
    SELECT series, unnest(['2023-05', '2024-03']) AS from_month,
           (SELECT max(month) FROM (SELECT month FROM levels GROUP BY month HAVING count(amount) = 3)) AS to_month
    FROM (SELECT DISTINCT series FROM levels)
)
SELECT s.*, a.amount AS from_value, b.amount AS to_value, (b.amount / nullif(a.amount, 0) - 1) * 100 AS cumulative_pct
FROM spans s
LEFT JOIN levels a ON a.series = s.series AND a.month = from_month
LEFT JOIN levels b ON b.series = s.series AND b.month = to_month
WHERE from_month <= to_month
