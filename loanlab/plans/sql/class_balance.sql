-- uses: complete_loans
SELECT
    serious_delinquency,
    loan_rows,
    loan_rows / (loan_rows + others) AS share,
    CASE WHEN others > 0 THEN if(serious_delinquency = 'Y', 1, least(1, 1.2::DOUBLE * others / loan_rows)) END
        AS downsample_rate,
    CASE WHEN others > 0 THEN if(serious_delinquency = 'N', 1, others / loan_rows) END AS upsample_rate
FROM (
    SELECT serious_delinquency, count(*) AS loan_rows, sum(count(*)) OVER () - count(*) AS others
    FROM complete_loans GROUP BY serious_delinquency
)
