-- The raw panel with non-finite numbers as null, and its month, debt date, debt age and split beside it.
SELECT
    * REPLACE (
        CASE WHEN isfinite(saldo_capital) THEN saldo_capital END AS saldo_capital,
        CASE WHEN isfinite(meses_desde_ultimo_pago) THEN meses_desde_ultimo_pago END AS meses_desde_ultimo_pago,
        CASE WHEN isfinite(duracion_llamadas_ultimos_6meses) THEN duracion_llamadas_ultimos_6meses END
            AS duracion_llamadas_ultimos_6meses
    ),
    CASE WHEN regexp_full_match(mes, '[0-9]{4}-(0?[1-9]|1[0-2])') AND mes[1:4] != '0000'
        THEN try_cast(mes || '-01' AS date) END AS month_start,
    CASE WHEN regexp_full_match(antiguedad_deuda, '(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d)( \d\d:\d\d:\d\d)?')
            AND antiguedad_deuda[1:4] != '0000'
        THEN try_cast(replace(antiguedad_deuda[1:10], '/', '-') AS date) END AS debt_start,
    CASE WHEN debt_start IS NOT NULL THEN greatest(DATE '2026-01-01' - debt_start, 0) END::int
        AS antiguedad_deuda_dias,
    CASE
        WHEN month_start < DATE '2025-10-01' THEN 'train'
        WHEN month_start = DATE '2025-10-01' THEN 'validation'
        WHEN month_start > DATE '2025-10-01' THEN 'test'
    END AS split
FROM debt_panel
