-- uses: panel_upsert
WITH touched AS (
    SELECT *, coalesce(lag(pago) OVER w, 0) AS pago_lag1, (row_number() OVER w)::int AS place
    FROM panel_upsert
    WHERE identificacion IN (SELECT identificacion FROM panel_upsert WHERE outcome != 'kept')
    WINDOW w AS (PARTITION BY identificacion ORDER BY mes)
)
SELECT
    identificacion, mes, pago_lag1,
    coalesce(avg(saldo_capital) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0) AS saldo_avg_3m,
    try_cast(dias_mora::hugeint - lag(dias_mora) OVER w AS bigint) AS cambio_mora,
    (sum(pago_lag1) OVER w)::bigint AS total_pagos_historicos,
    place AS meses_en_cartera,
    place - coalesce(max(place) FILTER (pago_lag1 != 0) OVER w, 0) AS meses_sin_pagar_consecutivos
FROM touched
WINDOW w AS (PARTITION BY identificacion ORDER BY mes)
