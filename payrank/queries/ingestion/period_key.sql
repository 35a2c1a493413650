SELECT
    line_id,
    mes[1:4]::int * 100 + ltrim(mes[5:], '-')::int AS mes_int,
    printf('%06d', mes_int) AS mes_str,
    mes_int % 100 AS mes_numero,
    (mes_numero + 2) // 3 AS trimestre
FROM panel_text
WHERE regexp_full_match(mes, '[0-9]{4}(-0?[1-9]|0[1-9]|-?1[0-2])')
