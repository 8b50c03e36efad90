-- uses: store_monthly_performance
WITH pairs AS (
    SELECT
        agency_name, loan_seq_no, this.report_month, this.delinquency_months, this.balance,
        date_diff('month', this.report_month, other.report_month) AS later,
        other.delinquency_months AS behind, other.in_default, other.zero_balance_code IS NOT NULL AS closes
    FROM store_monthly_performance this JOIN store_monthly_performance other USING (agency_name, loan_seq_no)
)
SELECT
    agency_name, loan_seq_no, report_month, delinquency_months, balance,
    count(*) FILTER (later BETWEEN -11 AND 0)::INTEGER AS reported_months,
    count(*) FILTER (later BETWEEN -11 AND 0 AND behind >= 1)::INTEGER AS late_months,
    max(behind) FILTER (later BETWEEN -11 AND 0) AS worst_delinquency,
    min(-later) FILTER (later <= 0 AND behind >= 1)::INTEGER AS months_since_late,
    CASE
        WHEN bool_or(in_default AND later BETWEEN 1 AND 12) THEN 'Y'
        WHEN bool_or(closes AND later BETWEEN 1 AND 12) OR max(later) >= 12 THEN 'N'
    END AS default_next_12m
FROM pairs
GROUP BY agency_name, loan_seq_no, report_month, delinquency_months, balance
HAVING NOT bool_or(later <= 0 AND (in_default OR closes))
