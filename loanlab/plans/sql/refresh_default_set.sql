-- uses: defaulted_loans, stream_ingest_performance_files AS delivered_rows
SELECT agency_name, loan_seq_no, min(delivered_at) AS added_at
FROM delivered_rows ANTI JOIN defaulted_loans USING (agency_name, loan_seq_no)
WHERE loan_seq_no IS NOT NULL AND (
    TRY_CAST(regexp_extract(cur_delinquency, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE) >= 3
    OR cur_delinquency = 'R'
    OR zero_balance_code IN ('02', '03', '09', '15', '16')
)
GROUP BY agency_name, loan_seq_no
UNION ALL
SELECT agency_name, loan_seq_no, NULL FROM defaulted_loans
