-- uses: _text_numbers
SELECT * EXCLUDE (non_binary), non_binary
FROM (
    SELECT
        line_id, column_name, try_cast(trunc(number) AS tinyint) AS flag,
        (count(*) FILTER (number NOT IN (0, 1)) OVER (PARTITION BY line_id))::int AS non_binary
    FROM _text_numbers
    WHERE column_name NOT IN ('identificacion', 'saldo_capital', 'dias_mora', 'meses_desde_ultimo_pago')
)
PIVOT (any_value(flag) FOR column_name IN (
    pago_mes_anterior, sin_pago_previo, contacto_mes_actual, contacto_mes_anterior, contacto_ultimos_6meses,
    duracion_llamadas_ultimos_6meses, pago
))
