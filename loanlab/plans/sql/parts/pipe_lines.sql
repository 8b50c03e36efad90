-- Every delivered line with the agency layout that its path implies, split at each pipe.
SELECT
    *,
    CASE
        WHEN regexp_full_match(file_path, 'fannie/Acquisition[^/]*\.txt') THEN 'fannie_acquisition'
        WHEN regexp_full_match(file_path, 'fannie/Performance[^/]*\.txt') THEN 'fannie_performance'
        WHEN regexp_full_match(file_path, 'freddie/historical_data1_Q[^/]*\.txt') THEN 'freddie_origination'
        WHEN regexp_full_match(file_path, 'freddie/historical_data1_time_Q[^/]*\.txt') THEN 'freddie_performance'
    END AS layout,
    CASE WHEN layout = 'fannie_acquisition' THEN 25 WHEN layout = 'fannie_performance' THEN 31
         WHEN layout IS NOT NULL THEN 26 END AS width,
    [nullif(field, '') FOR field IN string_split(line, '|')] AS f
FROM file_lines
