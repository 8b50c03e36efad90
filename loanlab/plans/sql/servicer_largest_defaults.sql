-- uses: monthly_rows
SELECT
    servicer_name,
    (row_number() OVER (PARTITION BY servicer_name ORDER BY max(balance) DESC, loan_seq_no))::INTEGER AS position,
    loan_seq_no,
    max(balance) AS default_balance
FROM monthly_rows
WHERE is_default AND servicer_name IS NOT NULL AND loan_seq_no IS NOT NULL AND balance IS NOT NULL
GROUP BY servicer_name, loan_seq_no
QUALIFY position <= 10
