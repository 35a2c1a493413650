-- uses: clean_panel
SELECT
    row_id, identificacion, mes,
    row_number() OVER (ORDER BY identificacion NULLS LAST, mes NULLS LAST, row_id) AS panel_position
FROM clean_panel
