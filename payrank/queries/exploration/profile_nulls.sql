-- uses: _column_counts
SELECT
    column_name, kind, n_rows, null_count,
    (row_number() OVER (ORDER BY null_count DESC, column_name))::int AS null_rank
FROM _column_counts
WHERE column_name != 'antiguedad_deuda_dias'
