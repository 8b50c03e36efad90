-- The areas under both curves, by trapezoids.
-- uses: curve_points
SELECT
    model_name, scope, originate_year,
    max(tp) AS positives,
    max(fp) AS negatives,
    positives + negatives AS scored_rows,
    sum(neg * (tp + earlier_tp) / 2) / nullif(positives * negatives, 0) AS roc_area,
    sum(pos * (tp / (tp + fp) + earlier_precision) / 2) / nullif(positives, 0) AS pr_area,
    sum(if(score > 0.5, pos, neg)) / scored_rows AS accuracy
FROM (
    SELECT *,
        lag(tp, 1, 0) OVER downwards AS earlier_tp,
        lag(tp / (tp + fp), 1, tp / (tp + fp)) OVER downwards AS earlier_precision
    FROM curve_points
    WINDOW downwards AS (PARTITION BY model_name, scope, originate_year ORDER BY score DESC)
)
GROUP BY model_name, scope, originate_year
