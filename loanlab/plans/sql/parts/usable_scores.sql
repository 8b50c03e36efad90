-- The logged scores that can be measured.
SELECT * FROM model_scores WHERE label IN (0, 1) AND isfinite(score)
