-- uses: _judged
-- Confusion counts and metrics for each model, month and candidate threshold.
SELECT
    model_name, mes, threshold_pct,
    count(*) FILTER (score >= threshold_pct / 100 AND pago = 1) AS tp,
    count(*) FILTER (score >= threshold_pct / 100 AND pago = 0) AS fp,
    count(*) FILTER (score < threshold_pct / 100 AND pago = 1) AS fn,
    count(*) FILTER (score < threshold_pct / 100 AND pago = 0) AS tn,
    tp / greatest(tp + fp, 1) AS "precision",
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM (SELECT *, unnest(range(10, 90, 5))::int AS threshold_pct FROM _judged)
GROUP BY model_name, mes, threshold_pct
