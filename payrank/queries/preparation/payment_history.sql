-- uses: clean_panel
SELECT
    row_id, identificacion,
    coalesce(sum(pago) OVER earlier, 0)::bigint AS total_pagos_historicos,
    (place = 1)::int AS es_cliente_nuevo,
    place::int AS meses_en_cartera,
    total_pagos_historicos / (place - 1 + 0.001::double) AS ratio_pagos_exitosos,
    coalesce(place - 1 - max(place) FILTER (pago != 0) OVER earlier, place)::int AS meses_sin_pagar_consecutivos
FROM (
    SELECT *, row_number() OVER (PARTITION BY identificacion ORDER BY mes NULLS LAST, row_id) AS place
    FROM clean_panel
    WHERE identificacion IS NOT NULL
)
WINDOW earlier AS (PARTITION BY identificacion ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
