-- uses: clean_panel
SELECT
    identificacion,
    count(*) AS n_rows,
    min(mes) AS first_month,
    max(mes) AS last_month,
    count(*) FILTER (pago = 1) AS payments,
    coalesce(min(rows_after) FILTER (pago = 1), count(*)) AS unpaid_rows,
    max(saldo_capital) FILTER (rows_after = 0) AS last_saldo,
    avg(saldo_capital) FILTER (rows_after < 3) AS recent_saldo_avg
FROM (
    SELECT *, row_number() OVER (PARTITION BY identificacion ORDER BY mes DESC, row_id DESC) - 1 AS rows_after
    FROM clean_panel
    WHERE identificacion IS NOT NULL AND mes IS NOT NULL
)
GROUP BY identificacion
