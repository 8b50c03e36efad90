SELECT
    feature_name,
    category,
    count(*) AS loans,
    count(*) FILTER (serious_delinquency = 'Y') AS defaults,
    defaults / loans AS default_rate
FROM (SELECT COLUMNS(*)::VARCHAR FROM training_loans)
UNPIVOT INCLUDE NULLS (category FOR feature_name IN (
    loan_purpose, number_of_borrowers, channel, occupancy_status, first_time_homebuyer_flag, property_state,
    property_type, agency_name
))
GROUP BY feature_name, category
