-- uses: _dated_panel
SELECT
    min(row_id) AS first_row_id,
    max(row_id) AS last_row_id,
    identificacion,
    month_start AS mes,
    CASE WHEN identificacion IS NULL THEN 'no_id' WHEN month_start IS NULL THEN 'bad_month' ELSE 'repeated' END
        AS problem,
    count(*) AS n_rows,
    count(DISTINCT (
        genero, rango_edad_probable, departamento, banco, tipo_documento, antiguedad_deuda, saldo_capital,
        dias_mora, meses_desde_ultimo_pago, pago_mes_anterior, sin_pago_previo, contacto_mes_actual,
        contacto_mes_anterior, contacto_ultimos_6meses, duracion_llamadas_ultimos_6meses, pago
    )) AS versions,
    count(DISTINCT pago) FILTER (pago IN (0, 1)) = 2 AS label_conflict
FROM _dated_panel
GROUP BY identificacion, month_start
HAVING identificacion IS NULL OR month_start IS NULL OR count(*) > 1
