-- uses: _dated_panel
-- The row that stands for each customer and month.
SELECT * REPLACE (month_start AS mes)
FROM _dated_panel
WHERE identificacion IS NOT NULL AND month_start IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY identificacion, month_start)
