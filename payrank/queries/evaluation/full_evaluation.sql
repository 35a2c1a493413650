-- uses: tuned_threshold_test, _aucs
SELECT
    tp + fp + fn + tn AS n_rows,
    * EXCLUDE (rule),
    (SELECT auc FROM _aucs WHERE scope = 'test' AND name = 'score_main') AS auc
FROM tuned_threshold_test
WHERE rule = 'top_decile'
