-- uses: _column_counts
SELECT
    column_name, n_distinct,
    n_rows - n_distinct AS duplicates,
    (row_number() OVER (ORDER BY n_distinct, column_name))::int AS duplicate_rank
FROM _column_counts
WHERE column_name != 'antiguedad_deuda_dias'
