WITH dated AS (
    SELECT * EXCLUDE (periodo, period),
           strftime(try_strptime(period, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m', '%m/%Y']), '%Y-%m') AS month
    FROM (SELECT *, trim(periodo, E' \t\r\n') AS period FROM cpi_sheet)
    WHERE regexp_full_match(period, '\d{4}-\d\d(-\d\d( \d\d:\d\d:\d\d)?)?|\d\d/\d{4}')
), revised AS (
    SELECT * EXCLUDE (row_id) FROM dated WHERE month IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY month ORDER BY row_id DESC) = 1
), levels AS (
    SELECT month, division,
           try_cast(regexp_extract(trim(replace(cell, ',', '.'), E' \t\r\n'), '^[+-]?\d+(\.\d+)?$') AS DOUBLE) AS level
    FROM revised UNPIVOT INCLUDE NULLS (cell FOR division IN (COLUMNS(* EXCLUDE (month))))
), filled AS (
    SELECT *, last_value(level IGNORE NULLS) OVER (PARTITION BY division ORDER BY month) AS known FROM levels
)
SELECT month, division, level,
       (known / nullif(lag(known) OVER (PARTITION BY division ORDER BY month), 0) - 1) * 100 AS change_pct,
       100 * level / nullif(max(level) FILTER (month = '2023-05') OVER (PARTITION BY division), 0) AS division_index
FROM filled
