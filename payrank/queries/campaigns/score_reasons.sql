-- uses: monthly_scoring, _term_inputs
SELECT
    identificacion, row_id, probabilidad_pago,
    if(contribution > 0, 'up', 'down') AS direction,
    (row_number() OVER (PARTITION BY row_id, contribution > 0 ORDER BY abs(contribution) DESC, feature))::int AS reason_rank,
    feature, contribution
FROM (
    SELECT row_id, feature, sum(coefficient * (x - center) / spread) AS contribution
    FROM _term_inputs
    WHERE feature != 'intercept'
    GROUP BY row_id, feature
)
JOIN monthly_scoring USING (row_id)
WHERE contribution != 0
QUALIFY reason_rank <= 3
