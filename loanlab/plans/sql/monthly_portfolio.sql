-- uses: dated_rows
SELECT
    agency_name,
    report_month,
    count(*) AS loans,
    coalesce(sum(owed), 0) AS balance,
    count(*) FILTER (in_default) AS loans_in_default,
    count(*) FILTER (report_month = first_default) AS new_defaults,
    count(*) FILTER (repaid) AS paid_off,
    loans_in_default / loans AS default_share
FROM (
    SELECT
        agency_name, report_month, max(balance) AS owed, bool_or(is_default) AS in_default,
        bool_or(zero_balance_code = '01') AS repaid,
        min(if(bool_or(is_default), report_month, NULL)) OVER (PARTITION BY agency_name, loan_seq_no) AS first_default
    FROM dated_rows
    GROUP BY agency_name, loan_seq_no, report_month
)
GROUP BY agency_name, report_month
