-- uses: group_rankings
SELECT month, report, count(*) AS n_groups,
       first(name ORDER BY round(mean_basket, 4), name) AS cheapest,
       first(name ORDER BY round(mean_basket, 4) DESC, name) AS dearest,
       min(mean_basket) AS min_value, max(mean_basket) AS max_value,
       (max(mean_basket) / nullif(min(mean_basket), 0) - 1) * 100 AS spread_pct
FROM group_rankings
GROUP BY ALL
