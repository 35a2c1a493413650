-- uses: _text_numbers, period_key
WITH numbers AS (
    SELECT
        line_id, column_name, cell,
        CASE
            WHEN column_name IN ('saldo_capital', 'meses_desde_ultimo_pago', 'duracion_llamadas_ultimos_6meses')
                THEN number::varchar
            WHEN number = trunc(number) AND column_name IN ('identificacion', 'dias_mora')
                THEN try_cast(cell AS bigint)::varchar
            WHEN number = trunc(number) THEN try_cast(number AS int)::varchar
        END AS value
    FROM _text_numbers
), cells AS (
    FROM numbers
    UNION ALL
    SELECT line_id, 'mes', mes, make_date(nullif(mes_int // 100, 0), mes_numero, 1)::varchar
    FROM panel_text LEFT JOIN period_key USING (line_id)
    UNION ALL
    SELECT
        line_id, 'antiguedad_deuda', antiguedad_deuda,
        CASE WHEN regexp_full_match(antiguedad_deuda, '(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d)( \d\d:\d\d:\d\d)?')
                AND antiguedad_deuda[1:4] != '0000'
            THEN try_cast(replace(antiguedad_deuda[1:10], '/', '-') AS date)::varchar END
    FROM panel_text
), lines AS (
    SELECT
        line_id,
        map(list(column_name), list(value)) AS v,
        string_agg(column_name, ',' ORDER BY column_name) FILTER (value IS NULL AND trim(cell, ' ') != '') AS bad
    FROM cells
    GROUP BY line_id
)
SELECT
    line_id,
    v['identificacion']::bigint AS identificacion,
    v['mes']::date AS mes,
    genero, rango_edad_probable, departamento, banco, tipo_documento,
    v['antiguedad_deuda']::date AS antiguedad_deuda,
    v['saldo_capital']::double AS saldo_capital,
    v['dias_mora']::bigint AS dias_mora,
    v['meses_desde_ultimo_pago']::double AS meses_desde_ultimo_pago,
    v['pago_mes_anterior']::int AS pago_mes_anterior,
    v['sin_pago_previo']::int AS sin_pago_previo,
    v['contacto_mes_actual']::int AS contacto_mes_actual,
    v['contacto_mes_anterior']::int AS contacto_mes_anterior,
    v['contacto_ultimos_6meses']::int AS contacto_ultimos_6meses,
    v['duracion_llamadas_ultimos_6meses']::double AS duracion_llamadas_ultimos_6meses,
    v['pago']::int AS pago,
    coalesce(bad, '') AS bad_columns
FROM panel_text JOIN lines USING (line_id)
