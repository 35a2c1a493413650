-- uses: confusion_matrix
WITH classes AS (
    SELECT
        actual::varchar AS line,
        n_rows AS correct,
        (sum(n_rows) OVER (PARTITION BY actual))::bigint AS support,
        n_rows / greatest(sum(n_rows) OVER (PARTITION BY predicted), 1) AS p,
        n_rows / greatest(support, 1) AS r,
        if(p + r = 0, 0, 2 * p * r / (p + r)) AS f
    FROM confusion_matrix
    QUALIFY actual = predicted
)
SELECT line, p AS "precision", r AS recall, f AS f1, support FROM classes
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::bigint FROM classes
UNION ALL
SELECT 'weighted avg', sum(COLUMNS('^[prf]$') * support) / greatest(sum(support), 1), sum(support)::bigint
FROM classes
UNION ALL
SELECT 'accuracy', share, share, share, total
FROM (SELECT sum(correct) / greatest(sum(support), 1) AS share, sum(support)::bigint AS total FROM classes)
