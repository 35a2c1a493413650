-- uses: _dated_panel
-- Every cell of the measures, the label and the debt's age.
SELECT row_id, column_name, value::double AS value
FROM _dated_panel
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    saldo_capital, dias_mora, meses_desde_ultimo_pago, pago_mes_anterior, sin_pago_previo, contacto_mes_actual,
    contacto_mes_anterior, contacto_ultimos_6meses, duracion_llamadas_ultimos_6meses, pago, antiguedad_deuda_dias
))
