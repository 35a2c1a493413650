-- uses: _text_cells
-- The filled category cells of the rows that have a split.
SELECT row_id, split, pago, column_name, coalesce(category, 'sin_info') AS category
FROM _text_cells
WHERE split IS NOT NULL AND column_name IN ('rango_edad_probable', 'departamento', 'banco', 'tipo_documento')
