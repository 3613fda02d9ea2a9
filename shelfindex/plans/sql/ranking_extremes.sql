-- uses: group_rankings
SELECT month, report, side,
       row_number() OVER (
           PARTITION BY month, report, side ORDER BY round(mean_basket, 4) * if(side = 'dearest', -1, 1), name
       ) AS place,
       name, mean_basket, vs_mean_pct
FROM (SELECT *, unnest(['cheapest', 'dearest']) AS side FROM group_rankings WHERE report <> 'metro_chain')
QUALIFY place <= 5
