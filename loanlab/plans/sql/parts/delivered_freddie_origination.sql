-- The delivered lines of one layout that have its width, with their origin.
-- uses: pipe_lines
SELECT
    f[1] AS credit_score, f[2] AS first_payment_date, f[3] AS first_time_homebuyer_flag, f[4] AS maturity_date,
    f[5] AS msa, f[6] AS mip, f[7] AS number_of_units, f[8] AS occupancy_status, f[9] AS original_cltv,
    f[10] AS original_dti, f[11] AS original_upb, f[12] AS original_ltv, f[13] AS original_interest_rate,
    f[14] AS channel, f[15] AS prepayment_penalty_flag, f[16] AS product_type, f[17] AS property_state,
    f[18] AS property_type, f[19] AS postal_code, f[20] AS loan_seq_no, f[21] AS loan_purpose,
    f[22] AS original_loan_term, f[23] AS number_of_borrowers, f[24] AS seller_name, f[25] AS servicer_name,
    f[26] AS super_conforming_flag,
    delivered_at, file_path, line_no
FROM pipe_lines
WHERE layout = 'freddie_origination' AND len(f) = width
