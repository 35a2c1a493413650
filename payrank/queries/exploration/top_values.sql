-- uses: _text_cells
SELECT
    column_name,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category))::int AS value_rank,
    category,
    count(*) AS n_rows
FROM _text_cells
WHERE category IS NOT NULL
GROUP BY column_name, category
QUALIFY value_rank <= 8
