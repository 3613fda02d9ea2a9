-- The files whose name claims a month and one of its halves.
WITH parsed AS (
    SELECT *, regexp_extract(
        lower(split_part(file_name, '/', -1)),
        '(?s)^(0[1-9]|1[0-2])([0-9]{4})_pais_parte([12]).*\.csv\.gz$', ['mm', 'yyyy', 'half']
    ) AS parts
    FROM price_files
)
SELECT file_id, archive_name, arrived_at, parts.yyyy || '-' || parts.mm AS month, parts.half::BIGINT AS half
FROM parsed
WHERE parts.mm <> ''
