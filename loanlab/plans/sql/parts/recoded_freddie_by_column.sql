-- Freddie's loan records in the shared vocabulary, numbers as text, with sentinels replaced per column.
SELECT
    'freddie' AS agency_name,
    * REPLACE (
        if(credit_score IN ('9', '99', '999', '9999', '000'), NULL, credit_score) AS credit_score,
        if(original_dti IN ('999', '9999'), NULL, original_dti) AS original_dti,
        if(original_ltv IN ('999', '9999'), NULL, original_ltv) AS original_ltv,
        if(original_cltv IN ('999', '9999'), NULL, original_cltv) AS original_cltv,
        if(mip IN ('000', '999'), NULL, mip) AS mip,
        if(number_of_units IN ('9', '99'), NULL, number_of_units) AS number_of_units,
        if(number_of_borrowers IN ('9', '99'), '1', number_of_borrowers) AS number_of_borrowers,
        if(first_time_homebuyer_flag IN ('9', '99'), 'U', first_time_homebuyer_flag) AS first_time_homebuyer_flag,
        if(occupancy_status IN ('9', '99'), 'U', occupancy_status) AS occupancy_status,
        if(loan_purpose IN ('9', '99'), 'U', replace(loan_purpose, 'N', 'R')) AS loan_purpose,
        if(property_type IN ('9', '99'), 'U', property_type) AS property_type,
        if(channel IN ('9', '99', 'T'), 'U', channel) AS channel
    ),
    TRY_CAST(regexp_extract(first_payment_date, '^(\d{4})(0[1-9]|1[0-2])$', 1) AS INTEGER) AS originate_year
FROM freddie_origination
