-- The monthly rows that name a loan and a valid month.
-- uses: monthly_rows
SELECT * FROM monthly_rows WHERE loan_seq_no IS NOT NULL AND report_month IS NOT NULL
