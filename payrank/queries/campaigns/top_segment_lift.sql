-- uses: _judged
WITH test AS (
    FROM _judged WHERE split = 'test'
), shares AS (
    SELECT
        model_name, list(score ORDER BY score) AS scores, count(*) AS n, sum(pago) AS all_payers,
        unnest([1, 5, 10, 20, 30, 50, 100]) AS top_pct
    FROM test
    GROUP BY model_name
), cutoffs AS (
    SELECT
        * EXCLUDE (scores),
        (100 - top_pct) * (n - 1) AS hundredths,
        scores[hundredths // 100 + 1] AS low,
        scores[(hundredths + 99) // 100 + 1] AS high,
        low + (high - low) * (hundredths % 100) / 100 AS cutoff
    FROM shares
)
SELECT
    model_name, top_pct, cutoff,
    count(*) AS n_rows,
    count(*) FILTER (pago = 1) AS payers,
    payers / n_rows AS pay_rate,
    pay_rate / nullif(all_payers / n, 0) AS lift,
    payers / nullif(all_payers, 0) AS captured
FROM cutoffs JOIN test USING (model_name)
WHERE score >= cutoff
GROUP BY model_name, top_pct, cutoff, n, all_payers
