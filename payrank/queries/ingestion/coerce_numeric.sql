-- uses: _text_numbers
SELECT * EXCLUDE (zeroed), zeroed
FROM (
    SELECT
        line_id, column_name, coalesce(number, 0) AS number,
        (count(*) FILTER (number IS NULL) OVER (PARTITION BY line_id))::int AS zeroed
    FROM _text_numbers
    WHERE column_name NOT IN ('identificacion', 'pago')
)
PIVOT (any_value(number) FOR column_name IN (
    saldo_capital, dias_mora, meses_desde_ultimo_pago, pago_mes_anterior, sin_pago_previo,
    contacto_mes_actual, contacto_mes_anterior, contacto_ultimos_6meses, duracion_llamadas_ultimos_6meses
))
