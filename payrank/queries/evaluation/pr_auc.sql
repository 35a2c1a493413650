-- uses: _judged
SELECT
    model_name,
    count(pago) AS n_rows,
    count(*) FILTER (pago = 1) AS payers,
    avg(share_paying) FILTER (pago = 1) AS average_precision,
    payers / nullif(n_rows, 0) AS base_rate
FROM (VALUES ('score_main'), ('score_base')) AS models (model_name)
LEFT JOIN (
    SELECT model_name, pago, avg(pago) OVER (PARTITION BY model_name ORDER BY score DESC) AS share_paying
    FROM _judged
) USING (model_name)
GROUP BY model_name
