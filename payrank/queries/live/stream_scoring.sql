-- uses: _usable_terms
WITH messages AS (
    SELECT feed_id, identificacion, to_json(m) AS cells
    FROM (
        SELECT DISTINCT * EXCLUDE (sent_at) REPLACE (
            coalesce(mes, 'sin_info') AS mes,
            coalesce(genero, 'sin_info') AS genero,
            coalesce(rango_edad_probable, 'sin_info') AS rango_edad_probable,
            coalesce(departamento, 'sin_info') AS departamento,
            coalesce(banco, 'sin_info') AS banco,
            coalesce(tipo_documento, 'sin_info') AS tipo_documento,
            coalesce(antiguedad_deuda, 'sin_info') AS antiguedad_deuda,
            if(isfinite(saldo_capital), saldo_capital, 0) AS saldo_capital,
            if(isfinite(meses_desde_ultimo_pago), meses_desde_ultimo_pago, -1) AS meses_desde_ultimo_pago,
            if(isfinite(duracion_llamadas_ultimos_6meses), duracion_llamadas_ultimos_6meses, 0)
                AS duracion_llamadas_ultimos_6meses
        )
        FROM panel_feed
    ) m
), inputs AS (
    SELECT *, cells -> ('/' || feature) AS cell, CASE
        WHEN feature = 'intercept' THEN 1
        WHEN category IS NOT NULL THEN coalesce(cell = to_json(category), false)::int
        WHEN json_type(cell) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN cell::double
        ELSE 0
    END AS x
    FROM messages LEFT JOIN _usable_terms ON model_name = 'basic'
)
SELECT
    feed_id, identificacion,
    1 / (1 + exp(-coalesce(sum(coefficient * (x - center) / spread), 0))) AS probabilidad_pago
FROM inputs
GROUP BY feed_id, identificacion
