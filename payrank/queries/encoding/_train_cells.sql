-- uses: feature_matrix
-- Every feature of every train row, dummies aside.
SELECT row_id, feature, value
FROM feature_matrix UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (row_id, split, pago, dummies))))
WHERE split = 'train'
