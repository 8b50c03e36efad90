SELECT DISTINCT
    request_id, first_name, last_name, 'P' AS loan_purpose, 'R' AS channel,
    TRY_CAST(regexp_extract(ltv, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS INTEGER) AS original_ltv,
    occupancy_status,
    TRY_CAST(regexp_extract(dti, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS INTEGER) AS original_dti,
    TRY_CAST(regexp_extract(upb, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS INTEGER) AS original_upb,
    number_of_borrowers,
    first_buyer AS first_time_homebuyer_flag,
    TRY_CAST(regexp_extract(mip, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS INTEGER) AS mip,
    property_state,
    TRY_CAST(regexp_extract(number_of_units, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS INTEGER) AS number_of_units,
    TRY_CAST(regexp_extract(interest_rate, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE) AS original_interest_rate,
    TRY_CAST(regexp_extract(credit_score, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS INTEGER) AS credit_score,
    property_type
FROM applicant_forms
