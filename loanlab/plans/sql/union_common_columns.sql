SELECT
    agency_name, loan_seq_no, channel, seller_name, original_interest_rate, original_upb, original_loan_term,
    first_payment_date, original_ltv, original_cltv, number_of_borrowers, original_dti, credit_score,
    first_time_homebuyer_flag, loan_purpose, property_type, number_of_units, occupancy_status, property_state,
    postal_code, mip, product_type
FROM (
    SELECT 'fannie' AS agency_name, * FROM fannie_acquisition
    UNION ALL BY NAME
    SELECT 'freddie' AS agency_name, * FROM freddie_origination
)
