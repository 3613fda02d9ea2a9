-- uses: semester_series_job
SELECT area_level, area, month, max(period) AS source_period, arg_max(basket_value, period) AS basket_value,
       count(*) AS n_periods, count(*) OVER (PARTITION BY area_level, area, month) > 1 AS is_conflict
FROM semester_series_job s
GROUP BY area_level, area, month, round(s.basket_value, 4)
