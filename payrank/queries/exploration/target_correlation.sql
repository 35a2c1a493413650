-- uses: correlation_matrix
SELECT
    column_a AS column_name, n_pairs, correlation,
    (row_number() OVER (ORDER BY correlation DESC NULLS LAST, column_a))::int AS correlation_rank
FROM correlation_matrix
WHERE column_b = 'pago' AND column_a != 'pago'
