-- uses: _aucs
SELECT
    coalesce(max(n_rows), 0) AS n_rows,
    coalesce(max(payers), 0) AS payers,
    max(auc) FILTER (name = 'score_base') AS base_auc,
    max(auc) FILTER (name = 'score_main') AS main_auc,
    main_auc - base_auc AS auc_gain
FROM _aucs
WHERE scope = 'paired'
