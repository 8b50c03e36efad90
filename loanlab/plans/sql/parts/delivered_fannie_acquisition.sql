-- The delivered lines of one layout that have its width, with their origin.
-- uses: pipe_lines
SELECT
    f[1] AS loan_seq_no, f[2] AS channel, f[3] AS seller_name, f[4] AS original_interest_rate, f[5] AS original_upb,
    f[6] AS original_loan_term, f[7] AS origination_date, f[8] AS first_payment_date, f[9] AS original_ltv,
    f[10] AS original_cltv, f[11] AS number_of_borrowers, f[12] AS original_dti, f[13] AS credit_score,
    f[14] AS first_time_homebuyer_flag, f[15] AS loan_purpose, f[16] AS property_type, f[17] AS number_of_units,
    f[18] AS occupancy_status, f[19] AS property_state, f[20] AS postal_code, f[21] AS mip, f[22] AS product_type,
    f[23] AS co_borrower_credit_score, f[24] AS mortgage_insurance_type, f[25] AS relocation_mortgage_indicator,
    delivered_at, file_path, line_no
FROM pipe_lines
WHERE layout = 'fannie_acquisition' AND len(f) = width
