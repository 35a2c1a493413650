-- uses: clean_panel
(SELECT 'head' AS side, row_id, antiguedad_deuda, antiguedad_deuda_dias FROM clean_panel ORDER BY row_id LIMIT 10)
UNION ALL
(SELECT 'tail', row_id, antiguedad_deuda, antiguedad_deuda_dias FROM clean_panel ORDER BY row_id DESC LIMIT 5)
