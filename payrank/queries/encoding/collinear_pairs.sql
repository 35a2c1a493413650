-- uses: _train_cells
SELECT a.feature AS feature_a, b.feature AS feature_b, corr(a.value, b.value) AS correlation
FROM _train_cells a JOIN _train_cells b ON a.row_id = b.row_id AND a.feature < b.feature
GROUP BY feature_a, feature_b
HAVING isfinite(correlation) AND abs(correlation) >= 0.8
