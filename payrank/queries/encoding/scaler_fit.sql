-- uses: _train_cells, _dummies
SELECT
    feature,
    avg(value) AS center,
    if(min(value) = max(value), 1, stddev_pop(value)) AS spread,
    min(value) = max(value) AS is_constant
FROM (FROM _train_cells UNION ALL SELECT row_id, feature, value FROM _dummies WHERE split = 'train')
JOIN debt_panel USING (row_id)
WHERE pago IN (0, 1)
GROUP BY feature
