-- The feed with `mes` as a date and a non-finite balance as null.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(mes, '[0-9]{4}-(0?[1-9]|1[0-2])') AND mes[1:4] != '0000'
        THEN try_cast(mes || '-01' AS date) END AS mes,
    CASE WHEN isfinite(saldo_capital) THEN saldo_capital END AS saldo_capital
)
FROM panel_feed
