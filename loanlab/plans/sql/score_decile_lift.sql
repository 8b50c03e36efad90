-- uses: usable_scores
SELECT
    model_name,
    decile::INTEGER AS decile,
    count(*) AS scored_rows,
    count(*) FILTER (label = 1) AS defaults,
    avg(score) AS mean_score,
    avg(label) AS default_rate,
    avg(label) / nullif(overall_rate, 0) AS lift,
    sum(defaults) OVER (PARTITION BY model_name ORDER BY decile)
        / nullif(sum(defaults) OVER (PARTITION BY model_name), 0) AS captured_share
FROM (
    SELECT *,
        1 + 10 * (rank() OVER (model ORDER BY score DESC) - 1) // count(*) OVER model AS decile,
        avg(label) OVER model AS overall_rate
    FROM usable_scores
    WINDOW model AS (PARTITION BY model_name)
)
GROUP BY model_name, decile, overall_rate
