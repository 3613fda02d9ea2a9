-- uses: located_baskets, national_basket, year_over_year, group_spread
WITH panel AS (
    SELECT month, count(*) AS n_stores, count(DISTINCT chain) AS n_chains,
           count(DISTINCT province) FILTER (region IS NOT NULL) AS n_provinces,
           count(DISTINCT (province, trim(locality, E' \t\r\n')))
               FILTER (province IS NOT NULL AND trim(locality, E' \t\r\n') <> '') AS n_localities
    FROM located_baskets
    GROUP BY month
)
SELECT p.*, national_value, change_pct, yoy_pct,
       c.cheapest AS cheapest_chain, c.dearest AS dearest_chain, c.spread_pct AS chain_spread_pct,
       m.spread_pct AS metro_spread_pct, n.cheapest AS cheapest_neighbourhood, n.dearest AS dearest_neighbourhood
FROM panel p
LEFT JOIN national_basket b ON b.month = p.month
LEFT JOIN year_over_year y ON y.month = p.month AND y.area_level = 'national'
LEFT JOIN group_spread c ON c.month = p.month AND c.report = 'chain'
LEFT JOIN group_spread m ON m.month = p.month AND m.report = 'metro_chain'
LEFT JOIN group_spread n ON n.month = p.month AND n.report = 'neighbourhood'
