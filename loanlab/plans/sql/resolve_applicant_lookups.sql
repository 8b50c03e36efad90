SELECT
    lookup_id,
    request.applicant_id,
    count(record.applicant_id) AS matches,
    CASE WHEN request.applicant_id IS NULL THEN 'no_id' WHEN matches = 0 THEN 'unknown' WHEN matches = 1 THEN 'found'
         ELSE 'ambiguous' END AS status,
    if(matches = 1, min(first_name), NULL) AS first_name,
    if(matches = 1, min(last_name), NULL) AS last_name
FROM (SELECT DISTINCT * FROM lookup_requests) request
LEFT JOIN (SELECT DISTINCT * FROM applicant_records) record ON record.applicant_id = request.applicant_id
GROUP BY lookup_id, request.applicant_id
