-- uses: monthly_moves
SELECT
    agency_name, report_year, from_state, to_state,
    count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY agency_name, report_year, from_state) AS roll_rate
FROM monthly_moves
GROUP BY agency_name, report_year, from_state, to_state
