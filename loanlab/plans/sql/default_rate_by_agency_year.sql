-- uses: build_training_table
SELECT
    agency_name,
    originate_year,
    count(*) AS loans,
    count(*) FILTER (serious_delinquency = 'Y') AS defaults,
    defaults / loans AS default_rate
FROM build_training_table
GROUP BY agency_name, originate_year
