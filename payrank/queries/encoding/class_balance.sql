-- uses: _dated_panel
WITH counts AS (
    SELECT count(*) FILTER (pago = 0) AS n0, count(*) FILTER (pago = 1) AS n1 FROM _dated_panel WHERE split = 'train'
), stages AS (
    SELECT 'before' AS stage, n0, n1 FROM counts
    UNION ALL
    SELECT 'after', n0, greatest(n1, 3 * n0 // 10) FROM counts
)
SELECT stage, 0 AS pago, n0 AS n_rows, (n0 + n1) / nullif(2 * n0, 0) AS balanced_weight, 1::double AS boost_weight
FROM stages
UNION ALL
SELECT stage, 1, n1, (n0 + n1) / nullif(2 * n1, 0), n0 / nullif(n1, 0) FROM stages
