-- uses: _text_cells, top_values
SELECT column_name, n_values, n_distinct, category AS top_value, n_rows AS top_count
FROM (
    SELECT column_name, count(category) AS n_values, count(DISTINCT category) AS n_distinct
    FROM _text_cells
    GROUP BY column_name
)
LEFT JOIN (FROM top_values WHERE value_rank = 1) USING (column_name)
