-- uses: _scores
-- The scores whose outcome is known.
SELECT * FROM _scores WHERE pago IN (0, 1)
