-- uses: read_fannie_acquisition AS fannie_acquisition, read_fannie_performance AS fannie_performance
-- uses: read_freddie_origination AS freddie_origination, read_freddie_performance AS freddie_performance
-- uses: build_training_table
SELECT * FROM build_training_table
