-- uses: _dated_panel
SELECT
    row_id, identificacion, month_start AS mes,
    CASE
        WHEN regexp_full_match(upper(genero), '[\s\v\x{85}\pZ]*(HOMBRE|H|MASCULINO|M)[\s\v\x{85}\pZ]*') THEN 'M'
        WHEN regexp_full_match(upper(genero), '[\s\v\x{85}\pZ]*(MUJER|FEMENINO|F)[\s\v\x{85}\pZ]*') THEN 'F'
        ELSE 'sin_info'
    END AS genero,
    coalesce(rango_edad_probable, 'sin_info') AS rango_edad_probable,
    coalesce(departamento, 'sin_info') AS departamento,
    coalesce(banco, 'sin_info') AS banco,
    coalesce(tipo_documento, 'sin_info') AS tipo_documento,
    debt_start AS antiguedad_deuda, antiguedad_deuda_dias,
    saldo_capital, dias_mora, meses_desde_ultimo_pago, pago_mes_anterior, sin_pago_previo, contacto_mes_actual,
    contacto_mes_anterior, contacto_ultimos_6meses, duracion_llamadas_ultimos_6meses, pago
FROM _dated_panel
