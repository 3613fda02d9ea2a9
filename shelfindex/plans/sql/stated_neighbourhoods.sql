-- uses: store_dimension
WITH named AS (
    SELECT *, nullif(lower(trim(barrio, E' \t\r\n')), '') AS stated, lower(trim(neighbourhood, E' \t\r\n')) AS computed
    FROM store_dimension JOIN store_master USING (row_id)
)
SELECT merchant_id, banner_id, store_id, province, neighbourhood, barrio AS stated_neighbourhood,
       CASE WHEN stated IS NULL THEN if(computed IS NULL, 'neither', 'computed_only')
            WHEN computed IS NULL THEN 'stated_only'
            ELSE if(stated = computed, 'same', 'different') END AS agreement
FROM named
