-- uses: numeric_cells
SELECT
    feature_name,
    (CASE WHEN x IS NULL THEN 0 WHEN lo = hi THEN 1 ELSE least(10, 1 + floor(10 * (x - lo) / (hi - lo))) END)::INTEGER
        AS bin,
    min(x) AS min_value,
    max(x) AS max_value,
    count(*) AS loans,
    count(*) FILTER (serious_delinquency = 'Y') AS defaults,
    defaults / loans AS default_rate
FROM (
    SELECT *, min(x) OVER (PARTITION BY feature_name) AS lo, max(x) OVER (PARTITION BY feature_name) AS hi
    FROM numeric_cells
)
GROUP BY feature_name, bin
