-- uses: pipe_lines
SELECT
    file_path,
    layout,
    count(*) AS total_lines,
    count(*) FILTER (line = '') AS empty_lines,
    if(layout IS NULL, NULL, count(*) FILTER (line <> '' AND len(f) = width)) AS good_lines,
    if(layout IS NULL, NULL, count(*) FILTER (line <> '' AND len(f) < width)) AS short_lines,
    if(layout IS NULL, NULL, count(*) FILTER (line <> '' AND len(f) > width)) AS long_lines,
    count(nullif(line, '')) - count(DISTINCT nullif(line, '')) AS repeated_lines
FROM pipe_lines
GROUP BY file_path, layout
