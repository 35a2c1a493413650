-- uses: _validation_sweep
SELECT * EXCLUDE (model_name) FROM _validation_sweep WHERE model_name = 'score_main'
