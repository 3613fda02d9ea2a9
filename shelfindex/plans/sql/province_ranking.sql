-- uses: group_rankings
SELECT month, name AS province, n_stores, mean_basket, vs_mean_pct, ranking
FROM group_rankings
WHERE report = 'province'
