WITH cells AS (
    SELECT 'fannie' AS agency_name, 'number_of_borrowers' AS column_name, number_of_borrowers AS raw_value
    FROM fannie_acquisition
    UNION ALL
    SELECT 'freddie', column_name, raw_value
    FROM freddie_origination UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (*))
)
SELECT
    agency_name,
    column_name,
    raw_value,
    CASE
        WHEN agency_name = 'fannie'
            THEN if(TRY_CAST(regexp_extract(raw_value, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE) >= 2, '2', '1')
        WHEN raw_value IN ('999', '9999', '000') THEN NULL
        WHEN column_name = 'number_of_borrowers' AND raw_value IN ('9', '99', 'U', '01') THEN '1'
        WHEN column_name = 'number_of_borrowers' AND raw_value = '02' THEN '2'
        WHEN raw_value IN ('9', '99') OR (column_name = 'channel' AND raw_value = 'T') THEN 'U'
        WHEN column_name = 'loan_purpose' THEN replace(raw_value, 'N', 'R')
        ELSE raw_value
    END AS new_value,
    count(*) AS records
FROM cells
WHERE new_value IS DISTINCT FROM raw_value
GROUP BY ALL
