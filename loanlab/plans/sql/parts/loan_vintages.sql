-- One row per loan with the least origination year and the greatest principal of its raw records.
-- uses: union_common_columns AS records
SELECT
    agency_name,
    loan_seq_no,
    min(TRY_CAST(if(
        agency_name = 'fannie',
        regexp_extract(first_payment_date, '^(0[1-9]|1[0-2])/(\d{4})$', 2),
        regexp_extract(first_payment_date, '^(\d{4})(0[1-9]|1[0-2])$', 1)
    ) AS INTEGER)) AS originate_year,
    max(TRY_CAST(regexp_extract(original_upb, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE)) AS lent
FROM records
WHERE loan_seq_no IS NOT NULL
GROUP BY agency_name, loan_seq_no
