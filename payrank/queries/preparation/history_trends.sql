-- uses: clean_panel
SELECT
    row_id, identificacion,
    coalesce(avg(saldo_capital) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0) AS saldo_avg_3m,
    coalesce(avg(dias_mora) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0) AS mora_avg_3m,
    saldo_capital - lag(saldo_capital) OVER w AS cambio_saldo,
    try_cast(dias_mora::hugeint - lag(dias_mora) OVER w AS bigint) AS cambio_mora,
    coalesce(dias_mora < lag(dias_mora) OVER w, false)::int AS mejora_mora
FROM clean_panel
WHERE identificacion IS NOT NULL
WINDOW w AS (PARTITION BY identificacion ORDER BY mes NULLS LAST, row_id)
