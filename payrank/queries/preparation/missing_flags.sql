-- uses: clean_panel
SELECT
    row_id,
    (meses_desde_ultimo_pago IS NULL)::int AS sin_historial_pago,
    (antiguedad_deuda IS NULL)::int AS sin_antiguedad_conocida,
    coalesce(meses_desde_ultimo_pago, -1) AS meses_desde_ultimo_pago
FROM clean_panel
