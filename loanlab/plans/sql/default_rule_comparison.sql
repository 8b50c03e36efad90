-- uses: monthly_rows
SELECT
    agency_name,
    rule_name,
    count(DISTINCT loan_seq_no) AS loans,
    count(DISTINCT loan_seq_no) FILTER (
        CASE rule_name
            WHEN 'delinquency_only' THEN behind >= 3
            WHEN 'older' THEN behind >= 3 OR cur_delinquency = 'R' OR zero_balance_code IN ('02', '03', '09', '15')
            ELSE is_default
        END
    ) AS defaults,
    defaults / loans AS default_rate
FROM (SELECT *, unnest(['delinquency_only', 'older', 'current']) AS rule_name FROM monthly_rows)
WHERE loan_seq_no IS NOT NULL
GROUP BY agency_name, rule_name
