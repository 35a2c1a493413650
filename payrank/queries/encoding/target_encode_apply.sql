-- uses: _category_cells, target_encode_fit
SELECT *
FROM (
    SELECT row_id, split, column_name, coalesce(encoded, (SELECT max(prior_rate) FROM target_encode_fit)) AS rate
    FROM _category_cells LEFT JOIN target_encode_fit USING (column_name, category)
)
PIVOT (any_value(rate) FOR column_name IN (departamento, banco, tipo_documento))
