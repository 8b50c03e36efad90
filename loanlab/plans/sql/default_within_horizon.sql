-- uses: monthly_rows
SELECT
    agency_name,
    loan_seq_no,
    min(TRY_CAST(trunc(age) AS BIGINT)) FILTER (is_default) AS first_default_age,
    max(TRY_CAST(trunc(age) AS BIGINT)) AS last_age,
    CASE WHEN first_default_age <= 24 THEN 'Y' WHEN last_age >= 24 OR count(zero_balance_code) > 0 THEN 'N' END
        AS default_24m
FROM monthly_rows
WHERE loan_seq_no IS NOT NULL
GROUP BY agency_name, loan_seq_no
