-- uses: prepare_applicants
SELECT
    time_bucket(INTERVAL 1 HOUR, submitted_at) AS hour_start,
    count(*) AS requests,
    count(*) FILTER (len([field FOR field IN fields IF replace(field, ' ', '') <> '']) < 14) AS incomplete_forms,
    coalesce(sum(original_upb), 0)::BIGINT AS requested_upb,
    avg(credit_score) FILTER (credit_score BETWEEN 301 AND 850) AS mean_credit_score
FROM prepare_applicants
JOIN (
    SELECT DISTINCT request_id, submitted_at, [*COLUMNS(* EXCLUDE (request_id, submitted_at))] AS fields
    FROM applicant_forms
) USING (request_id)
GROUP BY hour_start
