-- uses: numeric_cells, prepare_applicants
WITH cells AS (
    SELECT feature_name, x, true AS is_training FROM numeric_cells
    UNION ALL
    SELECT feature_name, x, false FROM prepare_applicants
    UNPIVOT (x FOR feature_name IN (
        original_dti, credit_score, original_upb, mip, number_of_units, original_ltv, original_interest_rate
    ))
), features AS (
    SELECT
        feature_name,
        count(x) FILTER (is_training) AS n,
        count(x) FILTER (NOT is_training) AS m,
        list(x ORDER BY x) FILTER (is_training AND x IS NOT NULL) AS ascending
    FROM cells GROUP BY feature_name
), cut_features AS (
    SELECT feature_name, n, m, [ascending[(k * n + 9) // 10] FOR k IN range(1, 10)] AS cuts FROM features
), binned AS (
    SELECT feature_name, is_training, len([cut FOR cut IN cuts IF cut < x]) AS bin
    FROM cells JOIN cut_features USING (feature_name) WHERE x IS NOT NULL
), shares AS (
    SELECT feature_name, n, m,
        (count(*) FILTER (is_training) + 0.5::DOUBLE) / (n + 5) AS t,
        (count(*) FILTER (NOT is_training) + 0.5::DOUBLE) / (m + 5) AS a
    FROM (SELECT feature_name, n, m, unnest(range(10)) AS bin FROM cut_features)
    LEFT JOIN binned USING (feature_name, bin)
    GROUP BY feature_name, n, m, bin
)
SELECT
    feature_name,
    n AS training_values,
    m AS applicant_values,
    if(n > 0 AND m > 0, sum((a - t) * ln(a / t)), NULL) AS stability_index
FROM shares
GROUP BY feature_name, n, m
