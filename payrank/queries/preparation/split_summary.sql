-- uses: _dated_panel
SELECT
    split,
    count(row_id) AS n_rows,
    count(DISTINCT identificacion) AS customers,
    count(*) FILTER (pago IN (0, 1)) AS labelled,
    count(*) FILTER (pago = 1) AS payers,
    payers / nullif(labelled, 0) AS pay_rate
FROM (VALUES ('train'), ('validation'), ('test')) AS splits (split)
LEFT JOIN _dated_panel USING (split)
GROUP BY split
