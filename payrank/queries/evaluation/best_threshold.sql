-- uses: _validation_sweep
SELECT model_name, metric, threshold_pct, metric_value
FROM _validation_sweep UNPIVOT (metric_value FOR metric IN (f1, "precision", recall))
QUALIFY row_number() OVER (PARTITION BY model_name, metric ORDER BY metric_value DESC, threshold_pct) = 1
