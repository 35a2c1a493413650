-- uses: _text_cells
SELECT
    column_name, category,
    count(*) AS n_rows,
    count(*) FILTER (pago = 1) AS payers,
    payers / n_rows AS pay_rate,
    row_number() OVER (PARTITION BY column_name ORDER BY pay_rate DESC, category) AS rate_rank
FROM (
    SELECT column_name, pago, CASE column_name
        WHEN 'genero' THEN coalesce(category, 'SIN INFO')
        WHEN 'antiguedad_deuda' THEN debt_start::varchar
        ELSE category
    END AS category
    FROM _text_cells
)
WHERE category IS NOT NULL AND pago IN (0, 1)
GROUP BY column_name, category
