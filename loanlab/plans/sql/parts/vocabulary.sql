-- One row with a map from each categorical feature to its values in slot order.
-- uses: index_categories
SELECT map(list(feature_name), list(categories)) AS known
FROM (SELECT feature_name, list(category ORDER BY category_index) AS categories FROM index_categories GROUP BY ALL)
