-- uses: _category_cells
SELECT * EXCLUDE (trust), trust * pay_rate + (1 - trust) * prior_rate AS encoded
FROM (
    SELECT
        column_name, category,
        count(*) AS n_rows,
        avg(pago) AS pay_rate,
        sum(sum(pago)) OVER (PARTITION BY column_name) / sum(n_rows) OVER (PARTITION BY column_name) AS prior_rate,
        1 / (1 + exp(-(n_rows - 20) / 10)) AS trust
    FROM _category_cells
    WHERE split = 'train' AND pago IN (0, 1) AND column_name != 'rango_edad_probable'
    GROUP BY column_name, category
)
