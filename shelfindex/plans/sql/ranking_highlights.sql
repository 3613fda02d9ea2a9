-- uses: group_rankings
SELECT month, report, name, ranking, mean_basket / 1000 AS thousands,
       avg(mean_basket) OVER (PARTITION BY month, report) AS peer_mean,
       ranking <= 3 AS is_top_three, mean_basket <= peer_mean + 0.0001 AS at_or_below_mean
FROM group_rankings
WHERE report <> 'neighbourhood'
