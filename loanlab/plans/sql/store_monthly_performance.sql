-- uses: dated_rows
SELECT
    agency_name,
    loan_seq_no,
    report_month,
    count(*) AS source_rows,
    max(TRY_CAST(trunc(behind) AS BIGINT)) AS delinquency_months,
    max(balance) AS balance,
    max(rate) AS interest_rate,
    max(zero_balance_code) AS zero_balance_code,
    bool_or(is_default) AS in_default
FROM dated_rows
GROUP BY agency_name, loan_seq_no, report_month
