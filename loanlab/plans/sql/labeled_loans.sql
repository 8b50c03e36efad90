-- uses: recoded_records, typed_records, defaulted_loans
SELECT
    agency_name, loan_seq_no, originate_year, original_dti, credit_score, original_upb, mip, number_of_units,
    original_ltv, original_interest_rate, loan_purpose, number_of_borrowers, channel, occupancy_status,
    first_time_homebuyer_flag, property_state, property_type, coalesce(serious_delinquency, 'N') AS serious_delinquency,
    original_cltv, original_loan_term, product_type, postal_code, seller_name, first_payment_date
FROM typed_records
FULL JOIN defaulted_loans USING (agency_name, loan_seq_no)
