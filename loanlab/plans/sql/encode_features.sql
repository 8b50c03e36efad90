-- uses: complete_loans, vocabulary
SELECT agency_name, loan_seq_no, (serious_delinquency = 'Y')::DOUBLE AS label, flatten([
    [original_dti, credit_score, original_upb, mip, number_of_units, original_ltv, original_interest_rate],
    [(value = loan_purpose)::DOUBLE FOR value IN known['loan_purpose']],
    [(value = number_of_borrowers::VARCHAR)::DOUBLE FOR value IN known['number_of_borrowers']],
    [(value = channel)::DOUBLE FOR value IN known['channel']],
    [(value = occupancy_status)::DOUBLE FOR value IN known['occupancy_status']],
    [(value = first_time_homebuyer_flag)::DOUBLE FOR value IN known['first_time_homebuyer_flag']],
    [(value = property_state)::DOUBLE FOR value IN known['property_state']],
    [(value = property_type)::DOUBLE FOR value IN known['property_type']],
    [(value = agency_name)::DOUBLE FOR value IN known['agency_name']]
]) AS features
FROM (SELECT *, (SELECT known FROM vocabulary) AS known FROM complete_loans)
