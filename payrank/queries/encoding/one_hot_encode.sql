-- uses: _dummies
SELECT row_id, split, string_agg(value::varchar, '' ORDER BY column_no, level_no) AS dummies
FROM _dummies
GROUP BY row_id, split
