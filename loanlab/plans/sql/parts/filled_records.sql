-- Every loan record, typed, labelled and filled.
-- uses: recoded_records, typed_records, defaulted_loans
SELECT
    typed_records.* REPLACE (coalesce(mip, 0) AS mip, coalesce(credit_score, quantile_disc(credit_score, 0.5) OVER ())
        AS credit_score),
    typed_records.credit_score IS NULL AND count(typed_records.credit_score) OVER () > 0 AS score_imputed,
    coalesce(serious_delinquency, 'N') AS serious_delinquency
FROM typed_records
LEFT JOIN defaulted_loans USING (agency_name, loan_seq_no)
