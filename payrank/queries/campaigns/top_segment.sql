-- uses: _dated_panel
SELECT top.*, banco, departamento, saldo_capital, dias_mora
FROM (
    SELECT row_id, identificacion, mes, pago, score_main, quantile_cont(score_main, 0.9) OVER () AS cutoff
    FROM score_log
    WHERE mes >= DATE '2025-11-01' AND isfinite(score_main)
    QUALIFY 10 * (rank() OVER (ORDER BY score_main DESC) - 1) <= count(*) OVER () - 1
) top
LEFT JOIN _dated_panel USING (row_id)
