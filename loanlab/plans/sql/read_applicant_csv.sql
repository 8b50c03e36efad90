-- uses: csv_lines
SELECT
    body.f[list_position(head.f, 'applicant_id')] AS applicant_id,
    body.f[list_position(head.f, 'first_name')] AS first_name,
    body.f[list_position(head.f, 'last_name')] AS last_name,
    body.f[list_position(head.f, 'loan_purpose')] AS loan_purpose,
    body.f[list_position(head.f, 'channel')] AS channel,
    body.f[list_position(head.f, 'original_ltv')] AS original_ltv,
    body.f[list_position(head.f, 'occupancy_status')] AS occupancy_status,
    body.f[list_position(head.f, 'original_dti')] AS original_dti,
    body.f[list_position(head.f, 'original_upb')] AS original_upb,
    body.f[list_position(head.f, 'number_of_borrowers')] AS number_of_borrowers,
    body.f[list_position(head.f, 'first_time_homebuyer_flag')] AS first_time_homebuyer_flag,
    body.f[list_position(head.f, 'mip')] AS mip,
    body.f[list_position(head.f, 'property_state')] AS property_state,
    body.f[list_position(head.f, 'number_of_units')] AS number_of_units,
    body.f[list_position(head.f, 'original_interest_rate')] AS original_interest_rate,
    body.f[list_position(head.f, 'credit_score')] AS credit_score,
    body.f[list_position(head.f, 'property_type')] AS property_type
FROM csv_lines body
JOIN csv_lines head ON head.file_path = body.file_path AND head.line_no = 1
WHERE regexp_full_match(body.file_path, 'applicants/[^/]*\.csv')
    AND body.line_no > 1 AND body.line <> '' AND len(body.f) = len(head.f)
