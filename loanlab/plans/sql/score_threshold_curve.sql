-- uses: curve_points
SELECT
    model_name,
    score AS threshold,
    tp,
    fp,
    tp / nullif(max(tp) OVER (PARTITION BY model_name), 0) AS recall,
    fp / nullif(max(fp) OVER (PARTITION BY model_name), 0) AS false_positive_rate,
    tp / (tp + fp) AS "precision"
FROM curve_points
WHERE scope = 'all'
