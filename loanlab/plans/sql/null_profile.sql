SELECT table_name, column_name, total_rows, null_rows, null_rows / nullif(total_rows, 0) AS null_share
FROM (
    SELECT 'fannie_acquisition' AS table_name, *
    FROM (SELECT count(*) AS total_rows, count(*) - count(COLUMNS(*)) FROM fannie_acquisition)
    UNPIVOT (null_rows FOR column_name IN (* EXCLUDE (total_rows)))
    UNION ALL
    SELECT 'fannie_performance' AS table_name, *
    FROM (SELECT count(*) AS total_rows, count(*) - count(COLUMNS(*)) FROM fannie_performance)
    UNPIVOT (null_rows FOR column_name IN (* EXCLUDE (total_rows)))
    UNION ALL
    SELECT 'freddie_origination' AS table_name, *
    FROM (SELECT count(*) AS total_rows, count(*) - count(COLUMNS(*)) FROM freddie_origination)
    UNPIVOT (null_rows FOR column_name IN (* EXCLUDE (total_rows)))
    UNION ALL
    SELECT 'freddie_performance' AS table_name, *
    FROM (SELECT count(*) AS total_rows, count(*) - count(COLUMNS(*)) FROM freddie_performance)
    UNPIVOT (null_rows FOR column_name IN (* EXCLUDE (total_rows)))
)
