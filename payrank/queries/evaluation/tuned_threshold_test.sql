-- uses: _judged, best_threshold, top_segment_lift
WITH rules AS (
    SELECT 'tuned' AS rule, threshold_pct / 100 AS threshold
    FROM best_threshold
    WHERE model_name = 'score_main' AND metric = 'f1'
    UNION ALL
    SELECT 'top_decile', max(cutoff) FROM top_segment_lift WHERE model_name = 'score_main' AND top_pct = 10
)
SELECT
    rule, threshold,
    count(*) FILTER (score >= threshold AND pago = 1) AS tp,
    count(*) FILTER (score >= threshold AND pago = 0) AS fp,
    count(*) FILTER (score < threshold AND pago = 1) AS fn,
    count(*) FILTER (score < threshold AND pago = 0) AS tn,
    tp / greatest(tp + fp, 1) AS "precision",
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
    (tp + tn) / greatest(tp + fp + fn + tn, 1) AS accuracy
FROM rules LEFT JOIN _judged ON model_name = 'score_main' AND split = 'test'
GROUP BY rule, threshold
