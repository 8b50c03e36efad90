-- uses: recoded_records, typed_records
SELECT column_name, quantile_disc(value, 0.5) AS median
FROM typed_records
UNPIVOT (value FOR column_name IN (original_dti, credit_score, original_upb, mip, number_of_units, original_ltv))
GROUP BY column_name
