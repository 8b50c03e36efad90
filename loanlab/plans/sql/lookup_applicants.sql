SELECT * FROM applicant_records WHERE applicant_id IN (SELECT applicant_id FROM lookup_requests)
