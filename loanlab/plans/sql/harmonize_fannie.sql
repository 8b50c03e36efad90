-- uses: recoded_fannie AS recoded_records, typed_records
SELECT * FROM typed_records
