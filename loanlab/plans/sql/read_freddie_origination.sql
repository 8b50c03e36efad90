-- uses: delivered_freddie_origination
SELECT * EXCLUDE (delivered_at, file_path, line_no) FROM delivered_freddie_origination
