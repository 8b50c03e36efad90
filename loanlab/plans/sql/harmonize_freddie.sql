-- uses: recoded_freddie AS recoded_records, typed_records
SELECT * FROM typed_records
