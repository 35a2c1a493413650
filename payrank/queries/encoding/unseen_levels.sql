-- uses: _category_cells
SELECT *
FROM (
    SELECT
        column_name, split, category,
        count(*) AS n_rows,
        n_rows / sum(n_rows) OVER (PARTITION BY column_name, split) AS share
    FROM _category_cells
    GROUP BY column_name, split, category
)
ANTI JOIN (FROM _category_cells WHERE split = 'train') USING (column_name, category)
