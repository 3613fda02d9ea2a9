-- uses: province_spellings
WITH typed AS (
    SELECT row_id, sucursales_tipo,
           try_cast(regexp_extract(trim(id_comercio, E' \t\r\n'), '^(\d{1,18})(\.0)?$', 1) AS BIGINT) AS merchant_id,
           try_cast(regexp_extract(trim(id_bandera, E' \t\r\n'), '^(\d{1,18})(\.0)?$', 1) AS BIGINT) AS banner_id,
           try_cast(regexp_extract(trim(id_sucursal, E' \t\r\n'), '^(\d{1,18})(\.0)?$', 1) AS BIGINT) AS store_id,
           try_cast(regexp_extract(trim(sucursales_latitud, E' \t\r\n'), '^[+-]?\d+(\.\d+)?$') AS DOUBLE) AS lat,
           try_cast(regexp_extract(trim(sucursales_longitud, E' \t\r\n'), '^[+-]?\d+(\.\d+)?$') AS DOUBLE) AS lon,
           nullif(trim(provincia, E' \t\r\n'), '') AS spelling
    FROM store_master
)
SELECT row_id, merchant_id, banner_id, store_id, lat, lon, coalesce(listed_name, spelling) AS province, region,
       coalesce(by_banner.cadena, by_merchant.cadena) AS chain,
       coalesce(lower(sucursales_tipo) = 'web', false) AS is_web,
       coalesce(is_capital, false) AND lat IS NOT NULL AND lon IS NOT NULL
           AND NOT (lat BETWEEN -34.71 AND -34.53 AND lon BETWEEN -58.53 AND -58.34) AS is_mislocated,
       coalesce(lat BETWEEN -55 AND -22 AND lon BETWEEN -73 AND -53, false) AS in_country
FROM typed
LEFT JOIN province_spellings USING (spelling)
LEFT JOIN provinces ON provincia = listed_name
LEFT JOIN chain_names by_banner
       ON by_banner.id_comercio::BIGINT = merchant_id AND by_banner.id_bandera::BIGINT = banner_id
LEFT JOIN chain_names by_merchant ON by_merchant.id_comercio::BIGINT = merchant_id AND by_merchant.id_bandera IS NULL
