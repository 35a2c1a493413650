-- uses: _monthly_sweep
SELECT * EXCLUDE (model_name) FROM _monthly_sweep WHERE model_name = 'score_main' AND mes IS NOT NULL
