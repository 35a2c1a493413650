-- uses: _dated_panel
SELECT row_id, strftime(month_start, '%Y%m')::int AS mes_int, strftime(month_start, '%Y%m') AS mes_str, split
FROM _dated_panel
WHERE split IS NOT NULL
