-- uses: named_months
WITH span AS (
    SELECT (SELECT (min(month) || '-01')::TIMESTAMP FROM named_months) AS first_month,
           date_trunc('month', make_timestamp(epoch_us(max(arrived_at)))) - INTERVAL 1 MONTH AS last_month
    FROM price_files
), calendar AS (
    SELECT unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS day, last_month FROM span
), names AS (
    SELECT strftime(day, '%Y-%m') AS month, day = last_month AS is_default,
           strftime(day, '%Y') || if(month(day) <= 6, 'A', 'B') || '.zip' AS semester_name,
           strftime(day, '%Y') || '.zip' AS year_name
    FROM calendar
), chosen AS (
    SELECT month, is_default,
           CASE WHEN semester_name IN (SELECT archive_name FROM price_files) THEN semester_name
                WHEN year_name IN (SELECT archive_name FROM price_files) THEN year_name END AS archive_name
    FROM names
)
SELECT month, archive_name, count(file_id) AS n_files,
       CASE WHEN archive_name IS NULL THEN 'no_archive' WHEN n_files < 2 THEN 'incomplete' ELSE 'ready' END AS status,
       is_default
FROM chosen LEFT JOIN named_months USING (month, archive_name)
GROUP BY month, archive_name, is_default
