-- uses: province_basket
WITH totals AS (
    SELECT month, sum(province_value * weight) AS national_value, sum(weight) AS weight_covered, count(*) AS n_provinces
    FROM province_basket
    GROUP BY month
)
SELECT *, (national_value / nullif(lag(national_value) OVER (ORDER BY month), 0) - 1) * 100 AS change_pct FROM totals
