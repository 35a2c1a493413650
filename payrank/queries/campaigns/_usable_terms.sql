-- The model terms that hold only finite numbers, with a spread of 0 as 1.
SELECT * REPLACE (if(spread = 0, 1, spread) AS spread)
FROM model_terms
WHERE isfinite(center) AND isfinite(spread) AND isfinite(coefficient)
