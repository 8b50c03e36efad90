-- Fannie's loan records in the shared vocabulary, numbers as text.
SELECT
    'fannie' AS agency_name,
    * REPLACE (
        if(TRY_CAST(regexp_extract(number_of_borrowers, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE) >= 2, '2', '1')
            AS number_of_borrowers
    ),
    TRY_CAST(regexp_extract(first_payment_date, '^(0[1-9]|1[0-2])/(\d{4})$', 2) AS INTEGER) AS originate_year
FROM fannie_acquisition
