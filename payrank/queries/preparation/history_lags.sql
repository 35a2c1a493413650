-- uses: clean_panel, business_features
SELECT
    row_id, identificacion,
    coalesce(lag(pago, 1) OVER w, 0) AS pago_lag1,
    coalesce(lag(saldo_capital, 1) OVER w, 0) AS saldo_capital_lag1,
    coalesce(lag(dias_mora, 1) OVER w, 0) AS dias_mora_lag1,
    coalesce(lag(pago, 2) OVER w, 0) AS pago_lag2,
    coalesce(lag(saldo_capital, 2) OVER w, 0) AS saldo_capital_lag2,
    coalesce(lag(dias_mora, 2) OVER w, 0) AS dias_mora_lag2,
    coalesce(lag(pago, 3) OVER w, 0) AS pago_lag3,
    coalesce(lag(saldo_capital, 3) OVER w, 0) AS saldo_capital_lag3,
    coalesce(lag(dias_mora, 3) OVER w, 0) AS dias_mora_lag3,
    coalesce(lag(contacto_total, 1) OVER w, 0) AS contacto_total_lag1
FROM clean_panel JOIN business_features USING (row_id)
WHERE identificacion IS NOT NULL
WINDOW w AS (PARTITION BY identificacion ORDER BY mes NULLS LAST, row_id)
