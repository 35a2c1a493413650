-- uses: clean_panel
SELECT
    mes,
    count(*) AS n_rows,
    count(*) FILTER (pago IN (0, 1)) AS labelled,
    count(*) FILTER (pago = 1) AS payers,
    payers / nullif(labelled, 0) AS pay_rate
FROM clean_panel
WHERE mes IS NOT NULL
GROUP BY mes
