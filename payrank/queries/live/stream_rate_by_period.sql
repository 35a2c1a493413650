-- uses: stream_panel_upsert
SELECT
    mes,
    coalesce(banco, 'sin_info') AS banco,
    count(*) AS n_rows,
    count(*) FILTER (pago IN (0, 1)) AS labelled,
    count(*) FILTER (pago = 1) AS payers,
    payers / nullif(labelled, 0) AS pay_rate
FROM stream_panel_upsert
GROUP BY 1, 2
