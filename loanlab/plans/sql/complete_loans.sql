SELECT * FROM (SELECT * FROM training_loans WHERE COLUMNS(*) IS NOT NULL)
WHERE isfinite(original_interest_rate) AND serious_delinquency IN ('Y', 'N')
