-- uses: prepare_applicants
SELECT
    request_id,
    list_sort([name FOR name IN names IF name IS NOT NULL]) AS broken_fields,
    broken_fields = [] AS is_valid
FROM (
    SELECT request_id, [
        if(replace(first_name, ' ', '') <> '', NULL, 'first_name'),
        if(replace(last_name, ' ', '') <> '', NULL, 'last_name'),
        if(credit_score BETWEEN 301 AND 850, NULL, 'credit_score'),
        if(original_interest_rate IS NOT NULL, NULL, 'interest_rate'),
        if(original_ltv BETWEEN 6 AND 105, NULL, 'ltv'),
        if(original_dti BETWEEN 0 AND 65, NULL, 'dti'),
        if(original_upb IS NOT NULL, NULL, 'upb'),
        if(mip BETWEEN 0 AND 55, NULL, 'mip'),
        if(number_of_units BETWEEN 1 AND 4, NULL, 'number_of_units'),
        if(number_of_borrowers IN ('1', '2'), NULL, 'number_of_borrowers'),
        if(property_state IN (SELECT property_state FROM state_codes), NULL, 'property_state'),
        if(property_type IN ('SF', 'CO', 'CP', 'MH', 'PU'), NULL, 'property_type'),
        if(occupancy_status IN ('P', 'I', 'S'), NULL, 'occupancy_status'),
        if(first_time_homebuyer_flag IN ('Y', 'N'), NULL, 'first_buyer')
    ] AS names
    FROM prepare_applicants
)
