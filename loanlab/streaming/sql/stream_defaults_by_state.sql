-- uses: dated_rows, union_common_columns AS records
SELECT agency_name, property_state, report_month, count(DISTINCT loan_seq_no) AS loans_in_default
FROM dated_rows
LEFT JOIN (SELECT agency_name, loan_seq_no, min(property_state) AS property_state FROM records GROUP BY ALL)
    USING (agency_name, loan_seq_no)
WHERE is_default
GROUP BY agency_name, property_state, report_month
