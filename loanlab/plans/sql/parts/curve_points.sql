-- One point per distinct score of each model, overall (scope all) and per origination year (scope year).
-- uses: usable_scores
SELECT
    model_name, scope, originate_year, score,
    count(*) FILTER (label = 1) AS pos,
    count(*) FILTER (label = 0) AS neg,
    (sum(pos) OVER downwards)::BIGINT AS tp,
    (sum(neg) OVER downwards)::BIGINT AS fp
FROM (
    SELECT model_name, 'year' AS scope, originate_year, label, score FROM usable_scores
    UNION ALL
    SELECT model_name, 'all', NULL, label, score FROM usable_scores
)
GROUP BY model_name, scope, originate_year, score
WINDOW downwards AS (PARTITION BY model_name, scope, originate_year ORDER BY score DESC)
