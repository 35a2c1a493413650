-- uses: _judged
-- The AUC of every set of rows that some query reports on, by the rank-sum formula.
WITH members AS (
    SELECT 'all' AS scope, model_name AS name, pago, score FROM _judged
    UNION ALL
    SELECT 'test', model_name, pago, score FROM _judged WHERE split = 'test'
    UNION ALL
    SELECT 'paired', model_name, pago, score FROM _judged WHERE split = 'validation'
    QUALIFY count(*) OVER (PARTITION BY row_id) = 2
    UNION ALL
    SELECT 'month', mes::varchar, pago, score FROM _judged WHERE model_name = 'score_main' AND mes IS NOT NULL
    UNION ALL
    SELECT
        unnest(['banco', 'departamento', 'tipo_documento']),
        coalesce(unnest([banco, departamento, tipo_documento]), 'sin_info'),
        _judged.pago, score
    FROM _judged LEFT JOIN debt_panel USING (row_id)
    WHERE model_name = 'score_main'
), ranked AS (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
    FROM members
    WINDOW w AS (PARTITION BY scope, name ORDER BY score)
)
SELECT
    scope, name,
    count(*) AS n_rows,
    count(*) FILTER (pago = 1) AS payers,
    (sum(mid_rank * pago) - payers * (payers + 1) / 2) / nullif(payers * (n_rows - payers), 0) AS auc
FROM ranked
GROUP BY scope, name
