-- uses: delivered_fannie_performance, delivered_freddie_performance
SELECT
    file_path, line_no, delivered_at, agency_name, loan_seq_no, report_period, cur_actual_upb, cur_delinquency,
    zero_balance_code
FROM (
    SELECT *, 'fannie' AS agency_name FROM delivered_fannie_performance
    UNION ALL BY NAME
    SELECT *, 'freddie' AS agency_name FROM delivered_freddie_performance
)
