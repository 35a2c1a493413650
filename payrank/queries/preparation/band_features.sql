-- uses: clean_panel
SELECT
    row_id,
    CASE
        WHEN saldo_capital > 10000000 THEN 'muy_alto'
        WHEN saldo_capital > 2000000 THEN 'alto'
        WHEN saldo_capital > 500000 THEN 'medio'
        WHEN saldo_capital > 0 THEN 'bajo'
    END AS saldo_capital_rango,
    CASE
        WHEN dias_mora > 90 THEN 'critico'
        WHEN dias_mora > 30 THEN 'mora_grave'
        WHEN dias_mora > 0 THEN 'mora_leve'
        WHEN dias_mora = 0 THEN 'al_dia'
    END AS dias_mora_categoria,
    CASE
        WHEN antiguedad_deuda_dias > 1500 THEN '4a+'
        WHEN antiguedad_deuda_dias > 730 THEN '2-4a'
        WHEN antiguedad_deuda_dias > 365 THEN '1-2a'
        WHEN antiguedad_deuda_dias > 180 THEN '181-365d'
        WHEN antiguedad_deuda_dias > 90 THEN '91-180d'
        WHEN antiguedad_deuda_dias > 30 THEN '31-90d'
        WHEN antiguedad_deuda_dias >= 0 THEN '0-30d'
    END AS antiguedad_deuda_rango
FROM clean_panel
