-- Every line of a CSV file, split and unquoted.
SELECT
    *,
    [
        nullif(if(regexp_full_match(field, '"([^"]|"")*"'), replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS f
FROM file_lines
WHERE file_path LIKE '%.csv'
