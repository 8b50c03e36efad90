-- uses: score_threshold_curve
WITH choices AS (
    SELECT model_name, threshold, tp, fp FROM score_threshold_curve
    UNION
    SELECT model_name, NULL, 0, 0 FROM score_threshold_curve
), priced AS (
    SELECT
        model_name, cost_ratio, threshold, tp, fp,
        cost_ratio * (max(tp) OVER (PARTITION BY model_name) - tp) + fp AS cost
    FROM (SELECT *, unnest([1, 5, 10, 20]) AS cost_ratio FROM choices)
)
SELECT * FROM priced
QUALIFY row_number() OVER (PARTITION BY model_name, cost_ratio ORDER BY cost, threshold DESC NULLS FIRST) = 1
