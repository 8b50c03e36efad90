-- The rows of recoded_records with their numbers converted.
SELECT * REPLACE (
    TRY_CAST(regexp_extract(credit_score, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS INTEGER) AS credit_score,
    TRY_CAST(regexp_extract(original_dti, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS INTEGER) AS original_dti,
    TRY_CAST(regexp_extract(number_of_borrowers, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS INTEGER) AS number_of_borrowers,
    TRY_CAST(regexp_extract(original_upb, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS INTEGER) AS original_upb,
    TRY_CAST(regexp_extract(original_ltv, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS INTEGER) AS original_ltv,
    TRY_CAST(regexp_extract(original_cltv, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS INTEGER) AS original_cltv,
    TRY_CAST(regexp_extract(original_loan_term, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS INTEGER) AS original_loan_term,
    TRY_CAST(regexp_extract(number_of_units, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS INTEGER) AS number_of_units,
    TRY_CAST(regexp_extract(mip, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS INTEGER) AS mip,
    TRY_CAST(regexp_extract(original_interest_rate, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE) AS original_interest_rate
)
FROM recoded_records
