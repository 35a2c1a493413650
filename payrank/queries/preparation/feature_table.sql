-- uses: missing_flags, band_features, history_lags, history_trends, payment_history, calendar_features
SELECT
    c.* EXCLUDE (antiguedad_deuda, antiguedad_deuda_dias)
        REPLACE (m.meses_desde_ultimo_pago AS meses_desde_ultimo_pago),
    c.antiguedad_deuda_dias, m.sin_historial_pago, m.sin_antiguedad_conocida,
    business_features.* EXCLUDE (row_id),
    band_features.* EXCLUDE (row_id),
    history_lags.* EXCLUDE (row_id, identificacion),
    history_trends.* EXCLUDE (row_id, identificacion),
    payment_history.* EXCLUDE (row_id, identificacion),
    calendar_features.* EXCLUDE (row_id)
FROM clean_panel c
JOIN missing_flags m USING (row_id)
JOIN business_features USING (row_id)
JOIN band_features USING (row_id)
JOIN calendar_features USING (row_id)
LEFT JOIN history_lags USING (row_id)
LEFT JOIN history_trends USING (row_id)
LEFT JOIN payment_history USING (row_id)
WHERE c.mes IS NOT NULL
