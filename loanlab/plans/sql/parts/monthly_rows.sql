-- The monthly rows of both agencies, with their numbers and month parsed.
SELECT
    agency_name, loan_seq_no, servicer_name, report_period, report_month, cur_delinquency, zero_balance_code,
    modification,
    TRY_CAST(regexp_extract(cur_delinquency, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE) AS behind,
    TRY_CAST(regexp_extract(loan_age, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE) AS age,
    TRY_CAST(regexp_extract(cur_actual_upb, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE) AS balance,
    TRY_CAST(regexp_extract(cur_interest_rate, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE) AS rate,
    TRY_CAST(regexp_extract(actual_loss, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE) AS loss,
    coalesce(behind >= 3 OR cur_delinquency = 'R' OR zero_balance_code IN ('02', '03', '09', '15', '16'), false)
        AS is_default
FROM (
    SELECT *, 'fannie' AS agency_name,
        try_strptime(regexp_extract(report_period, '^\d\d/01/\d{4}$'), '%m/%d/%Y')::DATE AS report_month
    FROM fannie_performance
    UNION ALL BY NAME
    SELECT *, 'freddie' AS agency_name,
        try_strptime(regexp_extract(report_period, '^\d{4}(0[1-9]|1[0-2])$'), '%Y%m')::DATE AS report_month
    FROM freddie_performance
)
