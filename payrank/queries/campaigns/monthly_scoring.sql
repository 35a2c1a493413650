-- uses: score_rows
-- A row reaches the interpolated 90th percentile when at most (n - 1) / 10 rows score higher.
SELECT
    identificacion, row_id, probabilidad_pago,
    (10 * (rank() OVER (ORDER BY probabilidad_pago DESC) - 1) <= count(*) OVER () - 1)::int AS prediccion,
    row_number() OVER (ORDER BY probabilidad_pago DESC, identificacion) AS list_position
FROM (
    FROM score_rows
    WHERE mes = DATE '2025-12-01' AND identificacion IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY identificacion)
)
