-- uses: _text_cells, _numeric_cells
-- Rows, nulls and distinct values of every column and of the debt's age.
SELECT
    column_name, kind,
    count(*) AS n_rows,
    count(*) - count(cell) AS null_count,
    count(DISTINCT cell) + (null_count > 0)::int AS n_distinct
FROM (
    SELECT column_name, 'text' AS kind, category AS cell FROM _text_cells
    UNION ALL SELECT column_name, 'numeric', if(value = 0, 0, value)::varchar FROM _numeric_cells
    UNION ALL SELECT 'identificacion', 'numeric', identificacion::varchar FROM debt_panel
)
GROUP BY column_name, kind
