-- uses: feature_table, _usable_terms
-- Every row of the feature table with every term of the model 'full', and the x that the term reads there.
SELECT *, cells -> ('/' || feature) AS cell, CASE
    WHEN feature = 'intercept' THEN 1
    WHEN category IS NOT NULL THEN coalesce(feature != 'mes' AND cell = to_json(category), false)::int
    WHEN json_type(cell) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN cell::double
    ELSE 0
END AS x
FROM (SELECT row_id, identificacion, mes, to_json(f) AS cells FROM feature_table f)
LEFT JOIN _usable_terms ON model_name = 'full'
