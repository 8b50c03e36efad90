-- uses: monthly_rows
WITH loans AS (
    SELECT
        agency_name,
        min(months) FILTER (is_default OR zero_balance_code IS NOT NULL) AS event_age,
        greatest(coalesce(event_age, max(months)), 0) AS exit_age,
        coalesce(min(months) FILTER (is_default) = event_age, false) AS defaulted
    FROM (SELECT *, TRY_CAST(trunc(age) AS BIGINT) AS months FROM monthly_rows)
    WHERE loan_seq_no IS NOT NULL AND months IS NOT NULL
    GROUP BY agency_name, loan_seq_no
), ages AS (
    SELECT
        agency_name,
        exit_age,
        sum(count(*)) OVER (PARTITION BY agency_name ORDER BY exit_age DESC)::BIGINT AS at_risk,
        count(*) FILTER (defaulted) AS defaults,
        count(event_age) - defaults AS closings
    FROM loans
    GROUP BY agency_name, exit_age
), steps AS (
    SELECT *, defaults / at_risk * coalesce(product(1 - (defaults + closings) / at_risk) OVER earlier, 1) AS step
    FROM ages
    WINDOW earlier AS (PARTITION BY agency_name ORDER BY exit_age ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT
    agency_name, exit_age::INTEGER AS age_months, at_risk, defaults, closings,
    sum(step) OVER (PARTITION BY agency_name ORDER BY exit_age) AS default_probability
FROM steps
WHERE exit_age <= 360
