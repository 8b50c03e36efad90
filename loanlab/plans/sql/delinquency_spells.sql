-- uses: dated_rows
WITH late AS (
    SELECT *, report_month - to_months(dense_rank() OVER timeline::INTEGER) AS spell
    FROM dated_rows
    WHERE cur_delinquency = 'R' OR behind >= 1
    WINDOW timeline AS (PARTITION BY agency_name, loan_seq_no ORDER BY report_month)
), spells AS (
    SELECT
        agency_name, loan_seq_no, min(report_month) AS start_month, max(report_month) AS end_month,
        count(DISTINCT report_month)::INTEGER AS months, bool_or(cur_delinquency = 'R' OR behind >= 3) AS serious
    FROM late
    GROUP BY agency_name, loan_seq_no, spell
)
SELECT *, EXISTS (
    SELECT 1 FROM dated_rows later
    WHERE later.agency_name = spells.agency_name AND later.loan_seq_no = spells.loan_seq_no
        AND later.report_month = spells.end_month + INTERVAL 1 MONTH AND later.behind = 0
) AS cured
FROM spells
