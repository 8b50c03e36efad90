-- uses: dated_rows
WITH months AS (
    SELECT *, min(report_month) FILTER (modification = 'Y') OVER (PARTITION BY agency_name, loan_seq_no) AS modified
    FROM dated_rows
), loans AS (
    SELECT agency_name, year(modified)::INTEGER AS modification_year, CASE
        WHEN bool_or(is_default AND later BETWEEN 1 AND 12) THEN 'redefaulted'
        WHEN bool_or(zero_balance_code IS NOT NULL AND later BETWEEN 0 AND 12) THEN 'closed'
        WHEN max(later) >= 12 THEN 'survived'
        ELSE 'pending'
    END AS outcome
    FROM (SELECT *, date_diff('month', modified, report_month) AS later FROM months WHERE modified IS NOT NULL)
    GROUP BY agency_name, loan_seq_no, modified
)
SELECT
    agency_name,
    modification_year,
    count(*) AS modified_loans,
    count(*) FILTER (outcome = 'redefaulted') AS redefaulted,
    count(*) FILTER (outcome = 'closed') AS closed,
    count(*) FILTER (outcome = 'survived') AS survived,
    count(*) FILTER (outcome = 'pending') AS pending,
    redefaulted / modified_loans AS redefault_rate
FROM loans
GROUP BY agency_name, modification_year
