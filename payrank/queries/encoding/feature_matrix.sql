-- uses: feature_table, target_encode_apply, one_hot_encode
WITH numbers AS (
    SELECT row_id, pago, coalesce(COLUMNS(* EXCLUDE (
        row_id, identificacion, mes, genero, rango_edad_probable, departamento, banco, tipo_documento, pago,
        saldo_capital_rango, dias_mora_categoria, antiguedad_deuda_rango
    )), 0)::double
    FROM feature_table
)
SELECT row_id, split, pago, departamento, banco, tipo_documento, numbers.* EXCLUDE (row_id, pago), dummies
FROM numbers JOIN target_encode_apply USING (row_id) JOIN one_hot_encode USING (row_id, split)
