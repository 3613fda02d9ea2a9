-- uses: named_months
SELECT coalesce(archive_name, '') AS archive_name, month, count(*) AS n_files, list_sort(list(DISTINCT half)) AS halves,
       count(*) >= 2 AS is_complete, make_timestamp(epoch_us(max(arrived_at))) AS last_arrival
FROM named_months
GROUP BY ALL
