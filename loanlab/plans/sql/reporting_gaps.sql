-- uses: dated_rows
SELECT
    agency_name,
    loan_seq_no,
    (earlier + INTERVAL 1 MONTH)::DATE AS gap_start,
    (report_month - INTERVAL 1 MONTH)::DATE AS gap_end,
    (date_diff('month', earlier, report_month) - 1)::INTEGER AS missing_months
FROM (
    SELECT *, lag(report_month) OVER (PARTITION BY agency_name, loan_seq_no ORDER BY report_month) AS earlier
    FROM dated_rows
)
WHERE date_diff('month', earlier, report_month) > 1
