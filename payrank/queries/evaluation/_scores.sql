-- Every finite score of either model, with its row's month and split.
SELECT
    row_id, identificacion, date_trunc('month', mes)::date AS mes, pago, model_name, score,
    CASE WHEN mes >= DATE '2025-11-01' THEN 'test' WHEN mes >= DATE '2025-10-01' THEN 'validation' END AS split
FROM score_log UNPIVOT (score FOR model_name IN (score_main, score_base))
WHERE isfinite(score)
