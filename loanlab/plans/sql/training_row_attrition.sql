-- uses: filled_records
SELECT
    agency_name,
    CASE
        WHEN loan_seq_no IS NULL THEN 'loan_seq_no'
        WHEN originate_year IS NULL THEN 'originate_year'
        WHEN original_dti IS NULL THEN 'original_dti'
        WHEN credit_score IS NULL THEN 'credit_score'
        WHEN original_upb IS NULL THEN 'original_upb'
        WHEN mip IS NULL THEN 'mip'
        WHEN number_of_units IS NULL THEN 'number_of_units'
        WHEN original_ltv IS NULL THEN 'original_ltv'
        WHEN original_interest_rate IS NULL THEN 'original_interest_rate'
        WHEN loan_purpose IS NULL THEN 'loan_purpose'
        WHEN number_of_borrowers IS NULL THEN 'number_of_borrowers'
        WHEN channel IS NULL THEN 'channel'
        WHEN occupancy_status IS NULL THEN 'occupancy_status'
        WHEN first_time_homebuyer_flag IS NULL THEN 'first_time_homebuyer_flag'
        WHEN property_state IS NULL THEN 'property_state'
        WHEN property_type IS NULL THEN 'property_type'
        ELSE 'kept'
    END AS outcome,
    count(*) AS records,
    count(*) FILTER (serious_delinquency = 'Y') AS defaults,
    defaults / records AS default_rate
FROM filled_records
GROUP BY agency_name, outcome
