-- uses: _term_inputs
SELECT
    row_id, identificacion, mes,
    1 / (1 + exp(-coalesce(sum(coefficient * (x - center) / spread), 0))) AS probabilidad_pago
FROM _term_inputs
GROUP BY row_id, identificacion, mes
