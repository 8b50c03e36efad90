-- uses: complete_loans
SELECT
    feature_name,
    category,
    count(*) AS loan_rows,
    (row_number() OVER (PARTITION BY feature_name ORDER BY count(*) DESC, category) - 1)::INTEGER AS category_index
FROM (SELECT COLUMNS(*)::VARCHAR FROM complete_loans)
UNPIVOT (category FOR feature_name IN (
    loan_purpose, number_of_borrowers, channel, occupancy_status, first_time_homebuyer_flag, property_state,
    property_type, agency_name
))
GROUP BY feature_name, category
