-- uses: delivered_freddie_origination
WITH winners AS (
    SELECT * FROM delivered_freddie_origination
    WHERE loan_seq_no IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY loan_seq_no ORDER BY delivered_at DESC, file_path DESC, line_no DESC
    ) = 1
)
SELECT *, 'kept' AS merge_action, NULL::TIMESTAMPTZ AS delivered_at
FROM freddie_origination ANTI JOIN winners USING (loan_seq_no)
UNION ALL BY NAME
SELECT * EXCLUDE (file_path, line_no), 'updated' AS merge_action
FROM winners SEMI JOIN freddie_origination USING (loan_seq_no)
UNION ALL BY NAME
SELECT * EXCLUDE (file_path, line_no), 'inserted' AS merge_action
FROM winners ANTI JOIN freddie_origination USING (loan_seq_no)
