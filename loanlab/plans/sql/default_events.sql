-- uses: monthly_rows
SELECT agency_name, loan_seq_no, report_period, cur_delinquency, zero_balance_code FROM monthly_rows WHERE is_default
