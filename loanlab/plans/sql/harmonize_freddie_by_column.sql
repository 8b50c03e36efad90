-- uses: recoded_freddie_by_column AS recoded_records, typed_records
SELECT * FROM typed_records
