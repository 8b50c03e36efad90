-- uses: delivered_fannie_performance
SELECT * EXCLUDE (delivered_at, file_path, line_no) FROM delivered_fannie_performance
