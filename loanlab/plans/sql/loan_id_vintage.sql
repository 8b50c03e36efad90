SELECT
    loan_seq_no,
    nullif(regexp_extract(loan_seq_no, '^[A-Z]\d(\d\d)(Q[1-4])', 1), '') AS origination_year,
    nullif(regexp_extract(loan_seq_no, '^[A-Z]\d(\d\d)(Q[1-4])', 2), '') AS origination_q
FROM freddie_origination
