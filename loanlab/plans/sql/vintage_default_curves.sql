-- uses: loan_vintages, monthly_rows
SELECT
    agency_name,
    originate_year,
    age_months::INTEGER AS age_months,
    count(DISTINCT loan_seq_no) AS loans,
    count(DISTINCT loan_seq_no) FILTER (age <= age_months) AS defaults,
    defaults / loans AS cumulative_default_rate
FROM (SELECT *, unnest(range(12, 121, 12)) AS age_months FROM loan_vintages WHERE originate_year IS NOT NULL)
LEFT JOIN (SELECT * FROM monthly_rows WHERE is_default) USING (agency_name, loan_seq_no)
GROUP BY agency_name, originate_year, age_months
