-- Freddie's loan records in the shared vocabulary, numbers as text, with sentinels replaced in every field.
SELECT
    'freddie' AS agency_name,
    * REPLACE (
        if(channel = 'T', 'U', channel) AS channel,
        replace(loan_purpose, 'N', 'R') AS loan_purpose,
        CASE number_of_borrowers WHEN 'U' THEN '1' WHEN '01' THEN '1' WHEN '02' THEN '2' ELSE number_of_borrowers END
            AS number_of_borrowers
    ),
    TRY_CAST(regexp_extract(first_payment_date, '^(\d{4})(0[1-9]|1[0-2])$', 1) AS INTEGER) AS originate_year
FROM (
    SELECT CASE
        WHEN COLUMNS(*) IN ('9', '99') THEN 'U'
        WHEN COLUMNS(*) NOT IN ('999', '9999', '000') THEN COLUMNS(*)
    END
    FROM freddie_origination
)
