-- uses: _numeric_cells
SELECT
    a.column_name AS column_a,
    b.column_name AS column_b,
    regr_count(a.value, b.value)::bigint AS n_pairs,
    nullif(corr(a.value, b.value), 'NaN'::double) AS correlation
FROM _numeric_cells a JOIN _numeric_cells b USING (row_id)
GROUP BY column_a, column_b
