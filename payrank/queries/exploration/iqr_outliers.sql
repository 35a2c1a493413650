-- uses: _numeric_cells, _numeric_summary
WITH fences AS (
    SELECT column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM _numeric_summary
    WHERE column_name IN ('saldo_capital', 'dias_mora', 'meses_desde_ultimo_pago', 'antiguedad_deuda_dias')
)
SELECT fences.*, count(*) FILTER (value NOT BETWEEN low_fence AND high_fence) AS outliers
FROM fences JOIN _numeric_cells USING (column_name)
GROUP BY ALL
