-- uses: _scores
-- A row reaches the interpolated 90th percentile when at most (n - 1) / 10 rows score higher.
SELECT
    row_number() OVER (ORDER BY score DESC, identificacion NULLS LAST, mes, row_id) AS list_position,
    identificacion, mes, pago,
    score AS probabilidad_pago,
    (10 * (rank() OVER (ORDER BY score DESC) - 1) <= count(*) OVER () - 1)::int AS prediccion
FROM (SELECT * EXCLUDE (mes) FROM _scores) JOIN (SELECT row_id, mes FROM score_log) USING (row_id)
WHERE model_name = 'score_main' AND split = 'test'
