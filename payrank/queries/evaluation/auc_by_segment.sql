-- uses: _aucs
SELECT scope AS column_name, name AS category, n_rows, payers, auc
FROM _aucs
WHERE scope IN ('banco', 'departamento', 'tipo_documento') AND auc IS NOT NULL
