-- uses: filled_records
SELECT * FROM (
    SELECT
        agency_name, loan_seq_no, originate_year, original_dti, credit_score, original_upb, mip, number_of_units,
        original_ltv, original_interest_rate, loan_purpose, number_of_borrowers, channel, occupancy_status,
        first_time_homebuyer_flag, property_state, property_type, serious_delinquency
    FROM filled_records
)
WHERE COLUMNS(*) IS NOT NULL
