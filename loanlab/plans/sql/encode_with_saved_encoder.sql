-- uses: vocabulary
WITH parts AS (
    SELECT applicant_id, [
        TRY_CAST(regexp_extract(original_dti, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS INTEGER),
        TRY_CAST(regexp_extract(credit_score, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS INTEGER),
        TRY_CAST(regexp_extract(original_upb, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS INTEGER),
        TRY_CAST(regexp_extract(mip, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS INTEGER),
        TRY_CAST(regexp_extract(number_of_units, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS INTEGER),
        TRY_CAST(regexp_extract(original_ltv, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS INTEGER),
        TRY_CAST(regexp_extract(original_interest_rate, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE)
    ] AS numbers, [
        [if(value = loan_purpose, 1, 0) FOR value IN known['loan_purpose']],
        [if(value = number_of_borrowers, 1, 0) FOR value IN known['number_of_borrowers']],
        [if(value = channel, 1, 0) FOR value IN known['channel']],
        [if(value = occupancy_status, 1, 0) FOR value IN known['occupancy_status']],
        [if(value = first_time_homebuyer_flag, 1, 0) FOR value IN known['first_time_homebuyer_flag']],
        [if(value = property_state, 1, 0) FOR value IN known['property_state']],
        [if(value = property_type, 1, 0) FOR value IN known['property_type']]
    ] AS blocks
    FROM (SELECT *, (SELECT known FROM vocabulary) AS known FROM applicant_records)
)
SELECT
    applicant_id,
    if(list_count(numbers) = 7, numbers || flatten([block || [1 - list_max(block)] FOR block IN blocks]), NULL)
        AS features
FROM parts
