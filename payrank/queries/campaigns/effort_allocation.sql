-- uses: _scores, band_features, clean_panel
WITH customers AS (
    SELECT
        s.mes, s.identificacion,
        coalesce(dias_mora_categoria, 'sin_info') AS campaign,
        score AS probabilidad_pago,
        saldo_capital,
        floor(least(greatest(score, 0), 1) * 1000000)::bigint AS weight
    FROM _scores s LEFT JOIN band_features USING (row_id) LEFT JOIN clean_panel USING (row_id)
    WHERE model_name = 'score_main' AND s.mes IS NOT NULL AND s.identificacion IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY s.mes, s.identificacion ORDER BY score DESC, row_id DESC) = 1
), shares AS (
    SELECT
        *,
        sum(weight) OVER (PARTITION BY mes) AS total,
        if(total > 0, count(*) OVER (PARTITION BY mes) // 2, 0) AS budget,
        budget * weight // greatest(total, 1) AS whole,
        budget * weight % greatest(total, 1) AS rest
    FROM customers
)
SELECT
    mes, identificacion, campaign, probabilidad_pago, saldo_capital,
    whole::bigint + (
        row_number() OVER (PARTITION BY mes ORDER BY rest DESC, probabilidad_pago DESC, identificacion)
            <= budget - sum(whole) OVER (PARTITION BY mes)
    )::int AS attempts
FROM shares
