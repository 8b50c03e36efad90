-- uses: filled_records
SELECT agency_name, loan_seq_no, credit_score, score_imputed, mip FROM filled_records
