-- uses: csv_lines
SELECT
    f[1] AS loan_purpose, f[2] AS channel, f[3] AS original_ltv, f[4] AS occupancy_status, f[5] AS original_dti,
    f[6] AS original_upb, f[7] AS number_of_borrowers, f[8] AS first_time_homebuyer_flag, f[9] AS originate_year,
    f[10] AS mip, f[11] AS property_state, f[12] AS number_of_units, f[13] AS agency_name,
    f[14] AS original_interest_rate, f[15] AS credit_score, f[16] AS property_type, f[17] AS default_flag
FROM csv_lines
WHERE regexp_full_match(file_path, 'training/[^/]*\.csv') AND len(f) = 17
