-- uses: _aucs
SELECT name::date AS mes, n_rows, payers, auc FROM _aucs WHERE scope = 'month' AND auc IS NOT NULL
