WITH dated AS (
    SELECT row_id,
           strftime(try_strptime(period, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m', '%m/%Y']), '%Y-%m') AS month,
           try_cast(regexp_extract(trim(headline, E' \t\r\n'), '^[+-]?\d+(\.\d+)?$') AS DOUBLE) AS cpi_level,
           try_cast(regexp_extract(trim(food, E' \t\r\n'), '^[+-]?\d+(\.\d+)?$') AS DOUBLE) AS food_level
    FROM (
        SELECT row_id, trim(periodo, E' \t\r\n') AS period,
               replace(nivel_general, ',', '.') AS headline, replace(alimentos, ',', '.') AS food
        FROM cpi_sheet
    )
    WHERE regexp_full_match(period, '\d{4}-\d\d(-\d\d( \d\d:\d\d:\d\d)?)?|\d\d/\d{4}')
), revised AS (
    SELECT * FROM dated WHERE month IS NOT NULL QUALIFY row_number() OVER (PARTITION BY month ORDER BY row_id DESC) = 1
), filled AS (
    SELECT *, last_value(cpi_level IGNORE NULLS) OVER (ORDER BY month) AS cpi,
           last_value(food_level IGNORE NULLS) OVER (ORDER BY month) AS food
    FROM revised
)
SELECT month, cpi_level, food_level,
       (cpi / nullif(lag(cpi) OVER (ORDER BY month), 0) - 1) * 100 AS cpi_change_pct,
       (food / nullif(lag(food) OVER (ORDER BY month), 0) - 1) * 100 AS food_change_pct
FROM filled
