WITH cells AS (
    SELECT agency_name, column_name, text, TRY_CAST(text AS INTEGER) AS number, NOT CASE column_name
        WHEN 'credit_score' THEN number BETWEEN 301 AND 850
        WHEN 'original_ltv' THEN number BETWEEN 6 AND 105
        WHEN 'original_dti' THEN number BETWEEN 0 AND 65
        WHEN 'mip' THEN number BETWEEN 0 AND 55
        WHEN 'number_of_units' THEN number BETWEEN 1 AND 4
        WHEN 'number_of_borrowers' THEN number BETWEEN 1 AND 2
        WHEN 'original_upb' THEN number % 1000 = 0
        WHEN 'property_type' THEN text IN ('SF', 'CO', 'CP', 'MH', 'PU')
        WHEN 'occupancy_status' THEN text IN ('P', 'I', 'S')
        WHEN 'first_time_homebuyer_flag' THEN text IN ('Y', 'N')
        WHEN 'property_state' THEN text IN (SELECT property_state FROM state_codes)
    END AS invalid
    FROM (SELECT COLUMNS(*)::VARCHAR FROM training_loans)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        credit_score, original_ltv, original_dti, mip, number_of_units, number_of_borrowers, original_upb,
        property_type, occupancy_status, first_time_homebuyer_flag, property_state
    ))
)
SELECT
    agency_name,
    column_name,
    count(*) AS total_rows,
    count(*) - count(text) AS null_rows,
    count(text) FILTER (invalid) AS invalid_rows,
    count(DISTINCT text) FILTER (invalid) AS invalid_values
FROM cells
GROUP BY agency_name, column_name
