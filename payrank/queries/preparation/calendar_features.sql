-- uses: clean_panel
SELECT
    row_id,
    month(mes)::int AS mes_numero,
    quarter(mes)::int AS trimestre,
    coalesce(month(mes) BETWEEN 8 AND 10, false)::int AS es_mes_alto,
    coalesce(month(mes) >= 11, false)::int AS es_fin_anio
FROM clean_panel
