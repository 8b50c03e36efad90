-- One row per loan and pair of consecutive months in which it reports.
-- uses: dated_rows
WITH states AS (
    SELECT agency_name, loan_seq_no, report_month, CASE
        WHEN bool_or(is_default) THEN 'default'
        WHEN count(zero_balance_code) > 0 THEN 'closed'
        WHEN max(behind) >= 2 THEN 'late_60'
        WHEN max(behind) >= 1 THEN 'late_30'
        WHEN count(behind) > 0 THEN 'current'
        ELSE 'unknown'
    END AS state
    FROM dated_rows
    GROUP BY agency_name, loan_seq_no, report_month
)
SELECT a.agency_name, year(a.report_month)::INTEGER AS report_year, a.state AS from_state, b.state AS to_state
FROM states a
JOIN states b ON b.agency_name = a.agency_name AND b.loan_seq_no = a.loan_seq_no
    AND b.report_month = a.report_month + INTERVAL 1 MONTH
