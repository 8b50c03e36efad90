-- uses: union_common_columns AS records
WITH cells AS (
    SELECT agency_name, column_name, text,
        TRY_CAST(regexp_extract(text, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS INTEGER) AS whole,
        TRY_CAST(regexp_extract(text, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE) AS number
    FROM records
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        credit_score, original_dti, number_of_borrowers, original_upb, original_ltv, original_cltv, original_loan_term,
        number_of_units, mip, original_interest_rate
    ))
), outcomes AS (
    SELECT agency_name, column_name, CASE
        WHEN text IS NULL THEN 'null'
        WHEN agency_name = 'freddie' AND text IN ('9', '99') THEN 'nine'
        WHEN agency_name = 'freddie' AND text IN ('999', '9999', '000') THEN 'sentinel'
        WHEN column_name = 'original_interest_rate' THEN if(number IS NULL, 'failed', 'clean')
        WHEN whole IS NULL THEN 'failed'
        WHEN whole <> number THEN 'truncated'
        ELSE 'clean'
    END AS outcome
    FROM cells
)
SELECT
    agency_name,
    column_name,
    count(*) FILTER (outcome = 'null') AS null_rows,
    count(*) FILTER (outcome = 'nine') AS nine_rows,
    count(*) FILTER (outcome = 'sentinel') AS sentinel_rows,
    count(*) FILTER (outcome = 'failed') AS failed_rows,
    count(*) FILTER (outcome = 'truncated') AS truncated_rows,
    count(*) FILTER (outcome = 'clean') AS clean_rows
FROM outcomes
GROUP BY agency_name, column_name
