-- uses: _monthly_sweep
-- The validation month's sweep, with zeros where there are no rows.
SELECT model_name, threshold_pct, coalesce(COLUMNS('^(tp|fp|fn|tn|precision|recall|f1)$'), 0)
FROM (
    SELECT model_name, unnest(range(10, 90, 5))::int AS threshold_pct
    FROM (VALUES ('score_main'), ('score_base')) AS models (model_name)
)
LEFT JOIN (FROM _monthly_sweep WHERE mes = DATE '2025-10-01') USING (model_name, threshold_pct)
