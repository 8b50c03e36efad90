-- uses: monthly_rows
SELECT DISTINCT agency_name, loan_seq_no, 'Y' AS serious_delinquency
FROM monthly_rows
WHERE is_default AND loan_seq_no IS NOT NULL
