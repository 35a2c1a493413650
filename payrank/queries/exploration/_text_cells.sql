-- uses: _dated_panel
-- Every cell of the panel's text columns.
SELECT row_id, pago, split, debt_start, column_name, category
FROM _dated_panel
UNPIVOT INCLUDE NULLS (category FOR column_name IN (
    mes, genero, rango_edad_probable, departamento, banco, tipo_documento, antiguedad_deuda
))
