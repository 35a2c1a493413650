-- uses: _judged, band_features, clean_panel
SELECT
    coalesce(dias_mora_categoria, 'sin_info') AS dias_mora_categoria,
    coalesce(saldo_capital_rango, 'sin_info') AS saldo_capital_rango,
    count(*) AS n_rows,
    count(*) FILTER (paid) AS payers,
    count(*) FILTER (is_top) AS top_rows,
    count(*) FILTER (is_top AND paid) AS top_payers,
    avg(score) AS mean_score,
    coalesce(sum(saldo_capital) FILTER (is_top), 0) AS top_balance,
    (top_payers / nullif(top_rows, 0)) / nullif(payers / n_rows, 0) AS lift
FROM (
    SELECT
        row_id, score,
        pago = 1 AS paid,
        10 * (rank() OVER (ORDER BY score DESC) - 1) <= count(*) OVER () - 1 AS is_top
    FROM _judged
    WHERE model_name = 'score_main' AND split = 'test'
)
LEFT JOIN band_features USING (row_id)
LEFT JOIN clean_panel USING (row_id)
GROUP BY 1, 2
