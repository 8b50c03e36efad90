-- uses: union_common_columns AS records, defaulted_loans
WITH sellers AS (
    SELECT
        seller_name,
        count(*) AS loans,
        count(*) FILTER (serious_delinquency = 'Y') AS defaults,
        defaults / loans AS default_rate,
        seller_name IS NOT NULL AND loans >= 30 AS ranked
    FROM (SELECT DISTINCT seller_name, agency_name, loan_seq_no FROM records WHERE loan_seq_no IS NOT NULL)
    LEFT JOIN defaulted_loans USING (agency_name, loan_seq_no)
    GROUP BY seller_name
)
SELECT * EXCLUDE (ranked), if(ranked, rank() OVER (PARTITION BY ranked ORDER BY default_rate DESC), NULL)::INTEGER
    AS risk_rank
FROM sellers
