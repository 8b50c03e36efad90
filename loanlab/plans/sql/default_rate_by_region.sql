SELECT
    CASE grouping(region, state) WHEN 0 THEN 'state' WHEN 1 THEN 'region' ELSE 'total' END AS level,
    region AS region_name,
    state AS property_state,
    count(*) AS loans,
    count(*) FILTER (serious_delinquency = 'Y') AS defaults,
    defaults / loans AS default_rate,
    coalesce(sum(original_upb), 0)::BIGINT AS principal,
    coalesce(sum(original_upb) FILTER (serious_delinquency = 'Y'), 0) / nullif(principal, 0) AS principal_default_rate
FROM (
    SELECT loan.*, coalesce(region_name, 'unknown') AS region, coalesce(code.property_state, 'unknown') AS state
    FROM training_loans loan LEFT JOIN state_codes code ON code.property_state = loan.property_state
)
GROUP BY ROLLUP (region, state)
