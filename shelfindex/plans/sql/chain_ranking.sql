-- uses: group_rankings
SELECT month, name AS chain, n_stores, mean_basket, vs_mean_pct, ranking, n_stores >= 10 AS is_representative
FROM group_rankings
WHERE report = 'chain'
