-- uses: _text_cells
SELECT column_name, category, count(*) AS n_rows, n_rows / sum(n_rows) OVER (PARTITION BY column_name) AS share
FROM (
    SELECT column_name, if(column_name = 'genero', coalesce(category, 'SIN INFO'), category) AS category
    FROM _text_cells
)
WHERE category IS NOT NULL
GROUP BY column_name, category
