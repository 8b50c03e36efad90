-- uses: usable_scores
SELECT
    model_name,
    count(*) FILTER (score > 0.5 AND label = 1) AS tp,
    count(*) FILTER (score > 0.5 AND label = 0) AS fp,
    count(*) FILTER (score <= 0.5 AND label = 1) AS fn,
    count(*) FILTER (score <= 0.5 AND label = 0) AS tn,
    (tp + tn) / count(*) AS accuracy,
    tp / nullif(tp + fp, 0) AS "precision",
    tp / nullif(tp + fn, 0) AS recall,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM usable_scores
GROUP BY model_name
