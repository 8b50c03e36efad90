-- uses: monthly_rows
SELECT
    servicer_name,
    count(*) AS report_rows,
    count(DISTINCT loan_seq_no) AS loans,
    count(DISTINCT loan_seq_no) FILTER (is_default) AS defaults,
    defaults / nullif(loans, 0) AS default_rate,
    quantile_disc(balance, 0.5) AS median_balance
FROM monthly_rows
WHERE agency_name = 'fannie'
GROUP BY servicer_name
