-- uses: feature_matrix, _dummies, _dated_panel
WITH cells AS (
    SELECT feature, value, if(c.split = 'train', NULL, month_start) AS mes
    FROM (
        SELECT row_id, split, feature, value
        FROM feature_matrix UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (row_id, split, pago, dummies))))
        UNION ALL SELECT row_id, split, feature, value FROM _dummies
    ) c JOIN (SELECT row_id, month_start FROM _dated_panel) USING (row_id)
), cuts AS (
    SELECT feature, list_sort(list_distinct([ordered[(k * len(ordered) + 9) // 10] FOR k IN range(1, 10)])) AS edges
    FROM (SELECT feature, list(value ORDER BY value) AS ordered FROM cells WHERE mes IS NULL GROUP BY feature)
), bins AS (
    SELECT feature, len(edges) + 1 AS n_bins,
        unnest(['-inf'::double] || edges) AS low, unnest(edges || ['inf'::double]) AS high
    FROM cuts
), shares AS (
    SELECT feature, mes, n_bins, high, count(*) AS n_rows,
        (count(*) FILTER (value > low AND value <= high) + 0.5::double) / (count(*) + 0.5::double * n_bins) AS share
    FROM cells JOIN bins USING (feature)
    GROUP BY feature, mes, n_bins, high
)
SELECT feature, m.mes, m.n_rows, m.n_bins::int AS n_bins, sum((m.share - t.share) * ln(m.share / t.share)) AS psi
FROM shares m JOIN shares t USING (feature, high)
WHERE m.mes IS NOT NULL AND t.mes IS NULL
GROUP BY ALL
