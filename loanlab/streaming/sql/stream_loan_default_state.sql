-- uses: monthly_rows
SELECT
    agency_name,
    loan_seq_no,
    count(*) AS rows_seen,
    if(bool_or(is_default), 'Y', 'N') AS serious_delinquency,
    min(report_month) FILTER (is_default) AS first_default_month,
    latest AS last_month,
    max(TRY_CAST(trunc(behind) AS BIGINT)) FILTER (report_month = latest) AS last_delinquency
FROM (SELECT *, max(report_month) OVER (PARTITION BY agency_name, loan_seq_no) AS latest FROM monthly_rows)
WHERE loan_seq_no IS NOT NULL
GROUP BY agency_name, loan_seq_no, latest
