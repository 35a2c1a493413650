-- uses: _scores
WITH ranked AS (
    SELECT
        mes, identificacion,
        max(score) AS probabilidad_pago,
        row_number() OVER (PARTITION BY mes ORDER BY max(score) DESC, identificacion) AS list_position,
        (10 * (rank() OVER (PARTITION BY mes ORDER BY max(score) DESC) - 1)
            <= count(*) OVER (PARTITION BY mes) - 1)::int AS prediccion
    FROM _scores
    WHERE model_name = 'score_main' AND identificacion IS NOT NULL AND mes IS NOT NULL
    GROUP BY mes, identificacion
)
SELECT a.*, b.list_position AS previous_position
FROM ranked a LEFT JOIN ranked b ON b.identificacion = a.identificacion AND b.mes = a.mes - INTERVAL 1 MONTH
