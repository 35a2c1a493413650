-- Every numeric cell of the text export, with its value if it is a number.
SELECT
    line_id, column_name, cell,
    CASE WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(cell AS double))
        THEN try_cast(cell AS double) END AS number
FROM panel_text
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    identificacion, saldo_capital, dias_mora, meses_desde_ultimo_pago, pago_mes_anterior, sin_pago_previo,
    contacto_mes_actual, contacto_mes_anterior, contacto_ultimos_6meses, duracion_llamadas_ultimos_6meses, pago
))
