-- uses: _dated_panel, band_features, payment_history
SELECT
    split,
    coalesce(dias_mora_categoria, 'sin_info') AS dias_mora_categoria,
    meses_sin_pagar_consecutivos AS streak,
    count(*) AS n_rows,
    count(*) FILTER (pago IN (0, 1)) AS labelled,
    count(*) FILTER (pago = 1) AS payers,
    payers / nullif(labelled, 0) AS pay_rate
FROM _dated_panel JOIN band_features USING (row_id) JOIN payment_history USING (row_id)
WHERE split IS NOT NULL
GROUP BY 1, 2, 3
