-- uses: _dated_panel, clean_panel, band_features
-- Every 0/1 feature of every row, with its place among the dummies.
WITH cells AS (
    SELECT row_id, split, column_name, level
    FROM (
        SELECT row_id, split, c.genero, c.rango_edad_probable, b.* EXCLUDE (row_id)
        FROM _dated_panel JOIN clean_panel c USING (row_id) JOIN band_features b USING (row_id)
        WHERE split IS NOT NULL
    )
    UNPIVOT INCLUDE NULLS (level FOR column_name IN (
        genero, rango_edad_probable, saldo_capital_rango, dias_mora_categoria, antiguedad_deuda_rango
    ))
), level_lists (column_no, column_name, levels) AS (
    SELECT if(column_name = 'genero', 1, 2), column_name, list(DISTINCT level ORDER BY level)
    FROM cells
    WHERE split = 'train' AND column_name IN ('genero', 'rango_edad_probable')
    GROUP BY column_name
    UNION ALL VALUES
        (3, 'saldo_capital_rango', ['bajo', 'medio', 'alto', 'muy_alto']),
        (4, 'dias_mora_categoria', ['al_dia', 'mora_leve', 'mora_grave', 'critico']),
        (5, 'antiguedad_deuda_rango', ['0-30d', '31-90d', '91-180d', '181-365d', '1-2a', '2-4a', '4a+'])
), kept AS (
    SELECT column_no, column_name, unnest(levels[2:]) AS level, generate_subscripts(levels[2:], 1) AS level_no
    FROM level_lists
)
SELECT
    row_id, split, column_no, level_no,
    column_name || '_' || kept.level AS feature,
    (cells.level IS NOT DISTINCT FROM kept.level)::int AS value
FROM cells JOIN kept USING (column_name)
