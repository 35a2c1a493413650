-- uses: clean_panel
SELECT
    row_id,
    dias_mora / nullif(saldo_capital + 1, 0) AS ratio_mora_saldo,
    contacto_mes_actual::bigint + contacto_mes_anterior + contacto_ultimos_6meses AS contacto_total,
    coalesce(pago_mes_anterior = 1 OR sin_pago_previo = 0, false)::int AS pago_reciente,
    saldo_capital * dias_mora AS saldo_x_mora
FROM clean_panel
