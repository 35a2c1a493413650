-- uses: _aucs
SELECT model_name, coalesce(payers, 0) AS payers, coalesce(n_rows - payers, 0) AS non_payers, auc
FROM (VALUES ('score_main'), ('score_base')) AS models (model_name)
LEFT JOIN _aucs ON scope = 'all' AND name = model_name
