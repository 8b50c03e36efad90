-- One row per training row and numeric feature; x is null unless the value is finite.
SELECT serious_delinquency, feature_name, if(isfinite(value), value, NULL) AS x
FROM training_loans
UNPIVOT INCLUDE NULLS (value FOR feature_name IN (
    original_dti, credit_score, original_upb, mip, number_of_units, original_ltv, original_interest_rate
))
