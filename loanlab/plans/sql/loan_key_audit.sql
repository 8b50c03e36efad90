-- uses: monthly_rows
WITH records AS (
    SELECT 'fannie' AS agency_name, loan_seq_no, count(*) AS n, count(DISTINCT r) AS different
    FROM fannie_acquisition r GROUP BY loan_seq_no
    UNION ALL
    SELECT 'freddie', loan_seq_no, count(*), count(DISTINCT r) FROM freddie_origination r GROUP BY loan_seq_no
), history AS (
    SELECT agency_name, loan_seq_no, count(*) AS months FROM monthly_rows GROUP BY agency_name, loan_seq_no
)
SELECT
    agency_name,
    loan_seq_no,
    coalesce(n, 0) AS loan_records,
    coalesce(different, 0) AS distinct_records,
    coalesce(months, 0) AS performance_rows,
    count(*) OVER (PARTITION BY loan_seq_no) = 2 AS at_other_agency
FROM records FULL JOIN history USING (agency_name, loan_seq_no)
WHERE loan_seq_no IS NOT NULL
QUALIFY loan_records <> 1 OR performance_rows = 0 OR at_other_agency
